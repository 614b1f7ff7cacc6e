-- Each fixture of two different clubs from both sides; points are null until it is played.
SELECT *,
    CASE sign(scored::BIGINT - conceded) WHEN 1 THEN 3 WHEN 0 THEN 1 WHEN -1 THEN 0 END AS points
FROM (
    SELECT *, unnest(['home', 'away']) AS side, unnest([home_team, away_team]) AS club,
        unnest([home_goals, away_goals]) AS scored, unnest([away_goals, home_goals]) AS conceded
    FROM ${numbered_fixtures}
    WHERE home_team <> away_team
)
