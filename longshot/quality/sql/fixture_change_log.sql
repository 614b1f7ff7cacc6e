WITH compared AS (
    SELECT *, lag(date) OVER history AS old_date, lag(home_goals) OVER history AS old_home_goals,
        lag(away_goals) OVER history AS old_away_goals
    FROM (SELECT * FROM fixtures UNION ALL BY NAME SELECT * FROM ${extract_fixtures})
    WINDOW history AS (
        PARTITION BY season, round, home_team, away_team
        ORDER BY fetched_at NULLS FIRST, response_id, position
    )
)
SELECT response_id, position, season, round, home_team, away_team, fetched_at, CASE
        WHEN old_date IS NULL THEN 'added'
        WHEN home_goals IS DISTINCT FROM old_home_goals
            OR away_goals IS DISTINCT FROM old_away_goals
        THEN if(old_home_goals IS NULL AND old_away_goals IS NULL, 'scored', 'corrected')
        WHEN date <> old_date THEN 'rescheduled'
    END AS change_type,
    old_date, date, old_home_goals, old_away_goals, home_goals, away_goals
FROM compared
WHERE response_id IS NOT NULL AND change_type IS NOT NULL
