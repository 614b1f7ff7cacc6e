WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY club ORDER BY closing_time, id) AS n,
        row_number() OVER (PARTITION BY club, favourite_won ORDER BY closing_time, id) AS nth_alike
    FROM (SELECT *, if(favourite = 'home', home_team, away_team) AS club FROM ${judged_odds})
    WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND closing_time IS NOT NULL
        AND outcome IS NOT NULL AND usable_opening[1] AND usable_opening[3] AND gap >= 0.5
), streaks AS (
    SELECT club, count(*) AS length, min(closing_time) AS started, max(closing_time) AS ended,
        max(n) AS last_n
    FROM numbered
    WHERE favourite_won = 1
    GROUP BY club, n - nth_alike
)
SELECT club, matches, coalesce(sum(length), 0)::BIGINT AS wins,
    coalesce(max(length), 0) AS longest_streak,
    first(started ORDER BY length DESC, last_n) AS streak_start,
    first(ended ORDER BY length DESC, last_n) AS streak_end,
    coalesce(max(length) FILTER (last_n = matches), 0) AS current_streak
FROM (SELECT club, count(*) AS matches FROM numbered GROUP BY club) LEFT JOIN streaks USING (club)
GROUP BY club, matches
