SELECT competition, season, max(number) AS max_round
FROM ${numbered_fixtures}
WHERE number >= 1
GROUP BY ALL
