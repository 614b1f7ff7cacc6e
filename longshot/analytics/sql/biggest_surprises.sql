SELECT competition,
    (row_number() OVER (PARTITION BY competition ORDER BY outcome_price DESC, id))::INTEGER
        AS position,
    id, season, home_team, away_team, home_score, away_score, outcome, outcome_price AS price
FROM ${judged_odds}
WHERE surprise = 1 AND isfinite(outcome_price)
QUALIFY position <= 10
