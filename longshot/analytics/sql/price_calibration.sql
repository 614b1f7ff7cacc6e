WITH snapshots AS (
    SELECT outcome AS result, unnest(['opening', 'closing']) AS snapshot,
        unnest([opening, closing]) AS prices, unnest([opening_chances, closing_chances]) AS chances
    FROM ${judged_odds}
), offers AS (
    SELECT result, snapshot, unnest(['home', 'draw', 'away']) AS outcome, unnest(prices) AS price,
        unnest(chances) AS chance
    FROM snapshots
    WHERE result IS NOT NULL AND chances IS NOT NULL
)
SELECT snapshot, outcome,
    list_max([low FOR low IN [1, 1.25, 1.5, 2, 2.5, 3, 4, 6, 10, 20] IF low <= price])::DOUBLE
        AS band_from,
    count(*) AS offers, count(*) FILTER (outcome = result) AS hits,
    avg((outcome = result)::INTEGER) AS hit_rate, avg(chance) AS mean_probability,
    avg(if(outcome = result, price, 0)) AS mean_payout
FROM offers
GROUP BY ALL
