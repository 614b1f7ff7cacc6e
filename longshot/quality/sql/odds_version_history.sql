WITH last_of_batch AS (
    SELECT * FROM ${clean_odds_batches} QUALIFY seq = max(seq) OVER (PARTITION BY id, updated_at)
), states AS (
    SELECT id, updated_at, nullif(COLUMNS('_closing$'), 'NaN'::FLOAT), home_score, away_score,
        row_number() OVER (PARTITION BY id ORDER BY seq IS NOT NULL, updated_at) AS n
    FROM (SELECT * FROM ${stored_odds} UNION ALL BY NAME SELECT * FROM last_of_batch)
), starts AS (
    SELECT *, (home_win_closing, draw_closing, away_win_closing, home_score, away_score) AS tracked
    FROM states
    QUALIFY n = 1 OR tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY n)
)
SELECT id, (row_number() OVER history)::INTEGER AS version, updated_at AS valid_from,
    lead(updated_at) OVER history AS valid_to,
    home_win_closing, draw_closing, away_win_closing, home_score, away_score
FROM starts
WINDOW history AS (PARTITION BY id ORDER BY n)
