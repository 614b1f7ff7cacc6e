WITH upserted AS MATERIALIZED (
    SELECT * REPLACE (home_score::VARCHAR AS home_score, away_score::VARCHAR AS away_score)
    FROM ${upsert_odds}
)
SELECT * FROM (WITH historical_odds AS (SELECT * FROM upserted) SELECT * FROM ${sum_per_round})
