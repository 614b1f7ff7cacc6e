SELECT id, count(*) OVER (PARTITION BY id) AS candidates, league, round, date
FROM historical_odds JOIN fixtures USING (season, home_team, away_team)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY abs(epoch_us(date) - epoch_us(closing_time)), date, round
) = 1
