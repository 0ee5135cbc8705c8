-- uses: usable_prefs, user_activity
SELECT uid, gid, score FROM usable_prefs JOIN user_activity USING (uid) WHERE status = 'legal'
