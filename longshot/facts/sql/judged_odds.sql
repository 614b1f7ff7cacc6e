-- Stored odds with NaN prices as null, and the verdicts on each match.
WITH priced AS (
    SELECT id, competition, season, home_team, away_team, closing_time, home_score, away_score,
        nullif(COLUMNS('_(opening|closing)$'), 'NaN'::FLOAT),
        [home_win_opening, draw_opening, away_win_opening]::DOUBLE[] AS opening,
        [home_win_closing, draw_closing, away_win_closing]::DOUBLE[] AS closing
    FROM ${stored_odds}
)
SELECT *,
    [coalesce(isfinite(price) AND price > 1, false) FOR price IN opening] AS usable_opening,
    [coalesce(isfinite(price) AND price > 1, false) FOR price IN closing] AS usable_closing,
    CASE WHEN list_bool_and(usable_opening)
         THEN [1 / price / list_sum([1 / other FOR other IN opening]) FOR price IN opening]
    END AS opening_chances,
    CASE WHEN list_bool_and(usable_closing)
         THEN [1 / price / list_sum([1 / other FOR other IN closing]) FOR price IN closing]
    END AS closing_chances,
    2 - sign(home_score::BIGINT - away_score) AS outcome_index,
    ['home', 'draw', 'away'][outcome_index] AS outcome,
    CASE WHEN home_win_opening < away_win_opening THEN 'home'
         WHEN home_win_opening > away_win_opening THEN 'away' END AS favourite,
    abs(home_win_opening - away_win_opening) AS gap,
    [home_win_opening, draw_opening, away_win_opening][outcome_index] AS outcome_price,
    coalesce(outcome_price >= 4, false)::INTEGER AS surprise,
    CASE WHEN surprise = 0 THEN NULL
         WHEN outcome = 'home' OR (outcome = 'draw' AND favourite = 'away') THEN away_team
         WHEN outcome = 'away' OR (outcome = 'draw' AND favourite = 'home') THEN home_team
    END AS fallen_giant,
    coalesce(favourite = outcome AND gap >= 0.5, false)::INTEGER AS favourite_won
FROM priced
