WITH compared AS (
    SELECT id, competition, season, home_score, away_score, home_goals, away_goals,
        sign(home_score::BIGINT - away_score) AS by_odds,
        sign(home_goals::BIGINT - away_goals) AS by_fixture
    FROM ${stored_odds}
    JOIN ${resolve_repeated_pairings} USING (id)
    JOIN fixtures USING (season, round, home_team, away_team)
)
SELECT * EXCLUDE (by_odds, by_fixture), CASE
    WHEN by_odds IS NULL AND by_fixture IS NULL THEN NULL
    WHEN by_odds IS NULL THEN 'odds_missing'
    WHEN by_fixture IS NULL THEN 'fixture_missing'
    WHEN by_odds <> by_fixture THEN 'outcome_differs'
    WHEN home_score <> home_goals OR away_score <> away_goals THEN 'score_differs'
END AS verdict
FROM compared
WHERE verdict IS NOT NULL
