SELECT id,
    first_value(id) OVER (same ORDER BY outcome IS NULL, updated_at DESC, id DESC) AS kept_id,
    count(*) OVER same AS copies, competition, season, home_team, away_team,
    closing_time::DATE AS day, surprise = 1 AS is_surprise
FROM ${judged_odds} JOIN (SELECT id, updated_at FROM historical_odds) USING (id)
WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND closing_time <> TIMESTAMP '1899-01-01'
WINDOW same AS (PARTITION BY season, home_team, away_team, closing_time::DATE)
QUALIFY id <> kept_id
