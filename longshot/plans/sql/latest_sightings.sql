-- The newest sighting of each fixture, and when the fixture was first seen.
SELECT *, min(fetched_at) OVER fixture AS first_seen_at
FROM ${extract_fixtures}
WINDOW fixture AS (PARTITION BY season, round, home_team, away_team)
QUALIFY row_number() OVER (fixture ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
