SELECT season, competition, fallen_giant AS club, count(*) AS falls,
    count(*) FILTER (fallen_giant = home) AS home_falls,
    min(round) AS first_round, max(round) AS last_round,
    (rank() OVER (PARTITION BY season ORDER BY count(*) DESC))::INTEGER AS position
FROM ${stg_surprises_per_club}
WHERE fallen_giant IS NOT NULL
GROUP BY season, competition, fallen_giant
QUALIFY position <= 10
