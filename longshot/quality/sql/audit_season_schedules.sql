WITH pairs AS (
    SELECT league, season, home_team, away_team, count(*) AS n FROM fixtures GROUP BY ALL
), pair_flaws AS (
    SELECT p.league, p.season, count(*) FILTER (p.n > 1) AS repeated_pairings,
        count(*) FILTER (back.n IS NULL) AS missing_returns
    FROM pairs p LEFT JOIN pairs back
        ON back.league = p.league AND back.season = p.season
        AND back.home_team = p.away_team AND back.away_team = p.home_team
    GROUP BY ALL
), club_flaws AS (
    SELECT league, season, count(DISTINCT club) AS clubs, count(*) FILTER (n > 1) AS double_bookings
    FROM (
        SELECT league, season, club, round, count(*) AS n
        FROM (SELECT *, unnest([home_team, away_team]) AS club FROM fixtures)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT league, season, count(*) AS matches, clubs, max(number) AS max_round,
    count(*) FILTER (number IS NULL) AS unnumbered,
    repeated_pairings, missing_returns, double_bookings
FROM ${numbered_fixtures}
JOIN pair_flaws USING (league, season)
JOIN club_flaws USING (league, season)
GROUP BY ALL
