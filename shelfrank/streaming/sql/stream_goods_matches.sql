-- uses: goods_channel_matches
SELECT * FROM goods_channel_matches
