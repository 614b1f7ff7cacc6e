WITH sent AS (
    SELECT * REPLACE (TIMESTAMP '2026-02-01 06:00:00' AS inserted_at) FROM ${stored_odds}
    UNION ALL BY NAME
    SELECT * REPLACE (TIMESTAMP '2026-03-02 01:00:00' AS inserted_at) FROM ${upsert_odds}
)
SELECT * REPLACE (min(sent.inserted_at) OVER (PARTITION BY id) AS inserted_at)
FROM sent
WHERE competition IN (SELECT competition FROM leagues)
QUALIFY sent.inserted_at = max(sent.inserted_at) OVER (PARTITION BY id)
