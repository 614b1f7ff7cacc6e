-- The min-max formula of isotonic regression, over every span of prices around a point.
WITH points AS (
    SELECT offered AS outcome, price, count(*) AS samples,
        count(*) FILTER (offered = result) AS hits
    FROM (
        SELECT outcome AS result, unnest(['home', 'draw', 'away']) AS offered,
            unnest(opening)::FLOAT AS price, unnest(usable_opening) AS is_usable
        FROM ${judged_odds}
    )
    WHERE result IS NOT NULL AND is_usable
    GROUP BY offered, price
), spans AS (
    SELECT outcome, low.price AS low, high.price,
        sum(high.hits) OVER span / sum(high.samples) OVER span AS rate
    FROM points low JOIN points high USING (outcome)
    WHERE low.price <= high.price
    WINDOW span AS (PARTITION BY outcome, low.price ORDER BY high.price)
), best_from AS (
    SELECT outcome, price, max(rate) OVER (PARTITION BY outcome, low ORDER BY price DESC) AS rate
    FROM spans
)
SELECT points.*, min(rate) AS probability
FROM points JOIN best_from USING (outcome, price)
GROUP BY ALL
