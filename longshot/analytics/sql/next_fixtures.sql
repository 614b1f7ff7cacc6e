SELECT league, season,
    (row_number() OVER (
        PARTITION BY league, season ORDER BY date, home_team, away_team, round
    ))::INTEGER AS position,
    date, weekday, round, home_team, away_team
FROM fixtures
WHERE date > TIMESTAMP '2026-02-01'
QUALIFY position <= 50
