WITH checked AS (
    SELECT f.*, home_goals IS NOT NULL AND away_goals IS NOT NULL AS is_played,
        count(o.id) > 0 AS is_covered,
        count(*) FILTER (outcome IS NOT NULL AND opening_chances IS NOT NULL) > 0 AS is_ready
    FROM fixtures f LEFT JOIN ${judged_odds} o USING (season, home_team, away_team)
    GROUP BY ALL
)
SELECT league, season, count(*) AS scheduled, count(*) FILTER (is_played) AS played,
    count(*) FILTER (is_played AND is_covered) AS covered,
    count(*) FILTER (is_played AND is_ready) AS ready, ready / nullif(played, 0) AS ready_share,
    min(date) FILTER (is_played AND NOT is_ready) AS first_gap
FROM checked
GROUP BY league, season
