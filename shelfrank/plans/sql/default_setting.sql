-- Fragment: the default limits for every `model` of `interactions`.
settings AS (
    SELECT DISTINCT model, 1 AS min_visits, 0.1::DOUBLE AS min_cosine, 500 AS list_length FROM interactions
),
