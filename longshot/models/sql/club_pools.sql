WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([home_team, away_team]) AS club, unnest([away_team, home_team]) AS rival,
        league
    FROM fixtures
), reach(club, reached) AS (
    SELECT club, club FROM links
    UNION
    SELECT reach.club, rival FROM reach JOIN links ON links.club = reached
), pooled AS (
    SELECT club, min(reached) AS pool FROM reach GROUP BY club
)
SELECT * FROM pooled JOIN (
    SELECT pool, count(DISTINCT club) AS pool_clubs, count(DISTINCT league) AS pool_leagues
    FROM pooled JOIN links USING (club)
    GROUP BY pool
) USING (pool)
