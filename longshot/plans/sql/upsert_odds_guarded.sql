WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq IS NOT NULL, updated_at, seq) AS n
    FROM (SELECT * FROM ${stored_odds} UNION ALL BY NAME SELECT * FROM ${clean_odds_batches})
), base AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY opening_time IS NOT DISTINCT FROM TIMESTAMP '1899-01-01', n DESC
    ) = 1
), results AS (
    SELECT * FROM versions
    WHERE home_score IS NOT NULL AND away_score IS NOT NULL
    QUALIFY n = max(n) OVER (PARTITION BY id)
), times AS (
    SELECT id, first(coalesce(inserted_at, updated_at) ORDER BY n) AS inserted_at,
        last(updated_at ORDER BY n) AS updated_at
    FROM versions
    GROUP BY id
)
SELECT base.* EXCLUDE (seq, n) REPLACE (
    coalesce(results.home_score, base.home_score) AS home_score,
    coalesce(results.away_score, base.away_score) AS away_score,
    times.inserted_at AS inserted_at, times.updated_at AS updated_at
)
FROM base LEFT JOIN results USING (id) JOIN times USING (id)
