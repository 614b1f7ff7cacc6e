SELECT loaded.* REPLACE (
    CASE WHEN f.league IS NULL THEN TIMESTAMP '2026-03-02 01:00:00'
         ELSE TIMESTAMP '2026-02-01 06:00:00' END AS inserted_at
)
FROM ${load_fixtures} loaded LEFT JOIN fixtures f USING (season, round, home_team, away_team)
