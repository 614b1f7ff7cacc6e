WITH running AS (
    SELECT competition, season, round,
        (sum(sum(surprises)) OVER (PARTITION BY competition, season ORDER BY round))::BIGINT
            AS cumulative
    FROM ${stg_surprises_per_round}
    GROUP BY competition, season, round
)
SELECT this.*, count(earlier.season) AS earlier_seasons, avg(earlier.cumulative) AS earlier_mean,
    arg_max(earlier.cumulative, earlier.season) AS previous_cumulative
FROM running this LEFT JOIN running earlier
    ON earlier.competition = this.competition AND earlier.round = this.round
    AND earlier.season < this.season
GROUP BY ALL
