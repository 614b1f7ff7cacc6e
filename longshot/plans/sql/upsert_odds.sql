WITH batch AS (
    SELECT * EXCLUDE (seq), min(updated_at) OVER (PARTITION BY id) AS inserted_at
    FROM ${clean_odds_batches}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, seq DESC) = 1
)
SELECT * FROM ${stored_odds} ANTI JOIN batch USING (id)
UNION ALL BY NAME
SELECT b.* REPLACE (coalesce(o.inserted_at, b.inserted_at) AS inserted_at)
FROM batch b LEFT JOIN historical_odds o USING (id)
