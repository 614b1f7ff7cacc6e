SELECT * REPLACE (TIMESTAMP '2026-02-01 06:00:00' AS inserted_at)
FROM fixtures
QUALIFY row_number() OVER (
    PARTITION BY round, home_team, away_team ORDER BY updated_at DESC, season DESC
) = 1
