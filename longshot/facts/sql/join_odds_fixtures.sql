SELECT o.*, f.round AS round_label, f.number AS round
FROM ${stored_odds} o LEFT JOIN ${numbered_fixtures} f USING (season, home_team, away_team)
