SELECT competition, season, count(*) AS matches,
    avg(list_sum([(opening_chances[i] - (i = outcome_index)::INTEGER) ^ 2 FOR i IN [1, 2, 3]]))
        AS opening_brier,
    avg(list_sum([(closing_chances[i] - (i = outcome_index)::INTEGER) ^ 2 FOR i IN [1, 2, 3]]))
        AS closing_brier,
    avg(-ln(opening_chances[outcome_index])) AS opening_log_loss,
    avg(-ln(closing_chances[outcome_index])) AS closing_log_loss
FROM ${judged_odds}
WHERE outcome IS NOT NULL AND opening_chances IS NOT NULL AND closing_chances IS NOT NULL
GROUP BY ALL
