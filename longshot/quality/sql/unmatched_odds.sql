WITH names AS (SELECT DISTINCT season, unnest([home_team, away_team]) AS name FROM fixtures)
SELECT id, competition, o.season, home_team, away_team, CASE
    WHEN home_team IS NULL OR away_team IS NULL THEN 'missing_team'
    WHEN home.name IS NULL AND away.name IS NULL THEN 'both_unknown'
    WHEN home.name IS NULL THEN 'home_unknown'
    WHEN away.name IS NULL THEN 'away_unknown'
    ELSE 'no_pairing'
END AS reason
FROM historical_odds o
ANTI JOIN fixtures USING (season, home_team, away_team)
LEFT JOIN names home ON home.season = o.season AND home.name = o.home_team
LEFT JOIN names away ON away.season = o.season AND away.name = o.away_team
