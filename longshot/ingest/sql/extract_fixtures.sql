SELECT f.* REPLACE (
    coalesce(home.team, f.home_team) AS home_team, coalesce(away.team, f.away_team) AS away_team
)
FROM ${flatten_fixtures} f
LEFT JOIN team_aliases home ON home.alias = f.home_team
LEFT JOIN team_aliases away ON away.alias = f.away_team
