SELECT competition, season, club, max(number) AS last_round
FROM (SELECT *, unnest([home_team, away_team]) AS club FROM ${numbered_fixtures})
GROUP BY ALL
