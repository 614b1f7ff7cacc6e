WITH renamed AS (
    SELECT f.* REPLACE (
        coalesce(home.team, f.home_team) AS home_team, coalesce(away.team, f.away_team) AS away_team
    ), f.home_team AS old_home, f.away_team AS old_away
    FROM fixtures f
    LEFT JOIN team_aliases home ON home.alias = f.home_team
    LEFT JOIN team_aliases away ON away.alias = f.away_team
)
SELECT * EXCLUDE (old_home, old_away) REPLACE (min(inserted_at) OVER twins AS inserted_at),
    count(*) OVER twins AS merged_rows
FROM renamed
WINDOW twins AS (PARTITION BY season, round, home_team, away_team)
QUALIFY row_number() OVER (twins ORDER BY updated_at DESC, old_home DESC, old_away DESC) = 1
