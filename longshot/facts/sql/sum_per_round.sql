SELECT competition, season, round, count(*) AS matches, sum(surprise)::BIGINT AS surprises,
    sum(favourite_won)::BIGINT AS favourite_wins
FROM ${paired_odds}
WHERE round IS NOT NULL
GROUP BY ALL
