WITH numbered AS (SELECT * FROM ${club_appearances} WHERE number IS NOT NULL),
totals AS (
    SELECT league, season, stage, rounds.number AS round, club,
        count(*) FILTER (counts) AS played,
        sum(if(counts, scored, 0))::BIGINT AS goals_for,
        sum(if(counts, conceded, 0))::BIGINT AS goals_against,
        sum(if(counts, points, 0))::BIGINT AS points
    FROM numbered
    JOIN (SELECT DISTINCT league, season, stage, number FROM numbered) rounds
        USING (league, season, stage),
    LATERAL (SELECT points IS NOT NULL AND numbered.number <= rounds.number AS counts)
    GROUP BY ALL
)
SELECT *, (rank() OVER (
    PARTITION BY league, season, stage, round
    ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC
))::INTEGER AS position
FROM totals
