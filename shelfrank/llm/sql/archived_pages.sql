WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex_digest FROM pages
), placed AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload) AS original FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
    -- Five hexadecimal digits make four of base32.
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
            1 + ((('0x' || substr(hex_digest, 1 + place // 4 * 5, 5))::BIGINT >> (15 - place % 4 * 5)) & 31), 1)
        FOR place IN range(32)], '') AS payload_digest,
    IF(page_id IS NOT DISTINCT FROM original, 'response', 'revisit') AS record_type,
    IF(record_type = 'revisit', original, NULL) AS refers_to
FROM placed
