-- Bisection on the exponent.
WITH RECURSIVE search(id, prices, step, low, high) AS (
    SELECT id, opening, 0, 0::DOUBLE, 1e8::DOUBLE FROM ${judged_odds}
    WHERE opening_chances IS NOT NULL
    UNION ALL
    SELECT id, prices, step + 1, if(total > 1, middle, low), if(total > 1, high, middle)
    FROM (
        SELECT *, (low + high) / 2 AS middle,
            list_sum([pow(price, -(low + high) / 2) FOR price IN prices]) AS total
        FROM search
        WHERE step < 80
    )
)
SELECT id, low AS exponent, pow(prices[1], -low) AS p_home, pow(prices[2], -low) AS p_draw,
    pow(prices[3], -low) AS p_away
FROM search
WHERE step = 80
