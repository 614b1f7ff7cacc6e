WITH batch AS (SELECT * FROM ${latest_sightings})
SELECT b.weekday, round, b.date, home_team, b.home_goals, b.away_goals, away_team, b.league, season,
    coalesce(f.inserted_at, TIMESTAMP '2026-03-02') AS inserted_at,
    TIMESTAMP '2026-03-02' AS updated_at
FROM batch b LEFT JOIN fixtures f USING (season, round, home_team, away_team)
UNION ALL BY NAME
SELECT * FROM fixtures ANTI JOIN batch USING (season, round, home_team, away_team)
