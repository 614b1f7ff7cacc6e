SELECT response_id, position, fetched_at, strftime(date, '%a') AS weekday, round, date,
    home_team, home_goals, away_goals, away_team, league,
    year || '-' || (year::BIGINT + 1) AS season
FROM ${fixture_records}
WHERE reason IS NULL
