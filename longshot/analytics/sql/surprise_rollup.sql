SELECT competition, season, count(*) AS matches,
    count(*) FILTER (surprise = 1 AND outcome = 'home') AS home_surprises,
    count(*) FILTER (surprise = 1 AND outcome = 'draw') AS draw_surprises,
    count(*) FILTER (surprise = 1 AND outcome = 'away') AS away_surprises,
    avg(surprise) AS surprise_rate,
    sum(list_sum([if(opening[i] >= 4, opening_chances[i], 0) FOR i IN [1, 2, 3]]))
        AS expected_surprises
FROM ${judged_odds}
WHERE outcome IS NOT NULL AND opening_chances IS NOT NULL
GROUP BY CUBE (competition, season)
HAVING count(*) > 0
