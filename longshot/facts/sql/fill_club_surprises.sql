SELECT competition, season, club, round,
    cumulative_surprises - lag(cumulative_surprises, 1, 0) OVER (
        PARTITION BY competition, season, club ORDER BY round
    ) AS surprises,
    cumulative_surprises
FROM ${fct_surprises_per_club}
