SELECT 'fixtures' AS table_name, season, count(*) AS row_count FROM fixtures GROUP BY season
UNION ALL
SELECT 'historical_odds', season, count(*) FROM historical_odds GROUP BY season
