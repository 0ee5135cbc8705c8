WITH
-- include: preference_rules
SELECT uid, rank, gid, score FROM picks
