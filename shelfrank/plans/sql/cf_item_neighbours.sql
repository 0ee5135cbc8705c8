WITH
-- include: preference_rules
SELECT gid, rank, other, similarity FROM neighbours
