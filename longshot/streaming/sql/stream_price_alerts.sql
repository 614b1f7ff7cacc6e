SELECT id, outcome, count(*) AS signals, min(updated_at) AS first_at, max(updated_at) AS last_at,
    first(opening ORDER BY updated_at, seq) AS opening_price,
    first(closing ORDER BY updated_at, seq) AS alert_price
FROM (
    SELECT *, unnest(['home', 'draw', 'away']) AS outcome,
        unnest([home_win_opening, draw_opening, away_win_opening]) AS opening,
        unnest([home_win_closing, draw_closing, away_win_closing]) AS closing
    FROM ${clean_odds_batches}
)
WHERE opening > 1 AND closing > 1 AND closing::DOUBLE / opening::DOUBLE < 0.9001
GROUP BY ALL
