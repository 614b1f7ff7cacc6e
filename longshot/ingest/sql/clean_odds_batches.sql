WITH numeric_text AS (
    SELECT DISTINCT *, [
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN text END
        FOR text IN [home_win_opening, draw_opening, away_win_opening,
                     home_win_closing, draw_closing, away_win_closing, home_score, away_score]
    ] AS texts
    FROM odds_batches
    WHERE id <> ''
), parsed AS (
    SELECT *,
        [CASE WHEN isfinite(price) THEN price END
         FOR price IN [TRY_CAST(text AS FLOAT) FOR text IN texts[1:6]]] AS prices,
        [CASE WHEN score = floor(score) THEN TRY_CAST(score AS INTEGER) END
         FOR score IN [TRY_CAST(text AS DOUBLE) FOR text IN texts[7:8]]] AS scores
    FROM numeric_text
)
SELECT seq, id, bookie, competition, season, home_team, away_team, opening_time, closing_time,
    prices[1] AS home_win_opening, prices[2] AS draw_opening, prices[3] AS away_win_opening,
    prices[4] AS home_win_closing, prices[5] AS draw_closing, prices[6] AS away_win_closing,
    scores[1] AS home_score, scores[2] AS away_score, batch_at AS updated_at
FROM parsed
