-- The cells of the three fact tables; row_key tells a competition's rows apart.
SELECT 'fct_surprises_per_season' AS table_name, competition, [round::VARCHAR] AS row_key,
    season AS column_name, column_position, surprises AS cell
FROM ${fct_surprises_per_season}
UNION ALL
SELECT 'fct_favourites_success_per_season', competition, [round::VARCHAR],
    season, column_position, success
FROM ${fct_favourites_success_per_season}
UNION ALL
SELECT 'fct_surprises_per_club', competition, [season, club],
    round::VARCHAR, round, cumulative_surprises
FROM ${fct_surprises_per_club}
