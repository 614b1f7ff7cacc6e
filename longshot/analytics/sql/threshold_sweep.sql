WITH played AS (SELECT * FROM ${judged_odds} WHERE outcome IS NOT NULL),
trials AS (
    SELECT competition, 'surprise' AS measure, unnest(range(4, 21)) / 2 AS threshold,
        outcome_price AS reached
    FROM played
    UNION ALL
    SELECT competition, 'favourite', unnest(range(1, 13)) / 4, if(favourite = outcome, gap, NULL)
    FROM played
)
SELECT competition, measure, threshold, count(*) AS matches,
    count(*) FILTER (reached >= threshold) AS hits, hits / matches AS hit_rate
FROM trials
GROUP BY competition, measure, threshold
