WITH
-- include: preference_rules
SELECT gid AS gid_a, other AS gid_b, users, dot, cosine FROM cosines WHERE gid < other
