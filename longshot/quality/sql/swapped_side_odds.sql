SELECT id, competition, o.season, o.home_team, o.away_team, closing_time::DATE AS day,
    min(f.round) AS round
FROM historical_odds o JOIN fixtures f
    ON f.season = o.season AND f.date::DATE = o.closing_time::DATE
    AND f.home_team = o.away_team AND f.away_team = o.home_team
WHERE closing_time <> TIMESTAMP '1899-01-01' AND NOT EXISTS (
    SELECT 1 FROM fixtures own
    WHERE own.season = o.season AND own.date::DATE = o.closing_time::DATE
        AND own.home_team = o.home_team AND own.away_team = o.away_team
)
GROUP BY ALL
