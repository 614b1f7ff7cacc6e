WITH kick_offs AS (SELECT season, date, unnest([home_team, away_team]) AS club FROM fixtures),
rested AS (
    SELECT favourite, surprise, (
        SELECT own.date::DATE - max(k.date)::DATE FROM kick_offs k
        WHERE k.season = o.season AND k.date < own.date
            AND k.club = if(favourite = 'home', home_team, away_team)
    ) AS rest
    FROM ${judged_odds} o JOIN ${resolve_repeated_pairings} own USING (id)
    WHERE outcome IS NOT NULL AND usable_opening[1] AND usable_opening[3] AND favourite IS NOT NULL
)
SELECT favourite AS favourite_side, if(rest > 14, 14, rest)::INTEGER AS rest_days,
    count(*) AS matches, sum(surprise)::BIGINT AS surprises, avg(surprise) AS surprise_rate
FROM rested
GROUP BY ALL
