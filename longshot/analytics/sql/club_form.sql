WITH sides AS (SELECT * FROM ${club_appearances}),
last_five AS (
    SELECT this.season, this.round, this.home_team, this.away_team, this.side, this.club,
        past.points, past.scored, past.conceded
    FROM sides this LEFT JOIN sides past
        ON past.club = this.club AND past.date < this.date AND past.points IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY this.season, this.round, this.home_team, this.away_team, this.side
        ORDER BY past.date DESC, past.season DESC, past.round DESC,
            past.home_team DESC, past.away_team DESC
    ) <= 5
)
SELECT season, round, home_team, away_team, side, club, count(points)::INTEGER AS form_matches,
    coalesce(sum(points), 0)::INTEGER AS form_points, coalesce(sum(scored), 0)::BIGINT AS goals_for,
    coalesce(sum(conceded), 0)::BIGINT AS goals_against
FROM last_five
GROUP BY ALL
