WITH moved AS (
    SELECT *,
        list_sum([abs(closing_chances[i] - opening_chances[i]) FOR i IN [1, 2, 3]]) / 2 AS shift,
        CASE favourite WHEN 'home' THEN 1 WHEN 'away' THEN 3 END AS favoured
    FROM ${judged_odds}
    WHERE opening_chances IS NOT NULL AND closing_chances IS NOT NULL
)
SELECT competition, season, count(*) AS matches, avg(shift) AS mean_shift, max(shift) AS max_shift,
    count(*) FILTER (closing[favoured] < opening[favoured]) AS shortened,
    count(*) FILTER (closing[favoured] > opening[favoured]) AS drifted,
    count(*) FILTER (sign(opening[1] - opening[3]) * sign(closing[1] - closing[3]) = -1) AS flipped
FROM moved
GROUP BY ALL
