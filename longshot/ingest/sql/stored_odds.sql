-- Stored odds with their scores as whole numbers.
SELECT * EXCLUDE (scores) REPLACE (scores[1] AS home_score, scores[2] AS away_score)
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND TRY_CAST(text AS DOUBLE) = floor(TRY_CAST(text AS DOUBLE))
             THEN TRY_CAST(TRY_CAST(text AS DOUBLE) AS INTEGER) END
        FOR text IN [home_score, away_score]
    ] AS scores
    FROM historical_odds
)
