WITH f AS (SELECT * FROM fixtures ANTI JOIN historical_odds USING (season, home_team, away_team)),
o AS (
    SELECT * FROM historical_odds ANTI JOIN fixtures USING (season, home_team, away_team)
    WHERE home_team IS NOT NULL AND away_team IS NOT NULL
), tallies AS (
    SELECT if(f.home_team = o.home_team, f.away_team, f.home_team) AS alias,
        if(f.home_team = o.home_team, o.away_team, o.home_team) AS team, count(*) AS votes
    FROM f JOIN o ON f.season = o.season AND f.date::DATE = o.closing_time::DATE
    WHERE f.home_team = o.home_team OR f.away_team = o.away_team
    GROUP BY ALL
)
SELECT *, sum(votes) OVER (PARTITION BY alias)::BIGINT AS all_votes
FROM tallies
QUALIFY row_number() OVER (PARTITION BY alias ORDER BY votes DESC, team) = 1
