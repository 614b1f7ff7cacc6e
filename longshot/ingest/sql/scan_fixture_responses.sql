SELECT response_id, league, year, fetched_at, max(reason) FILTER (position = 0) AS reason,
    (count(*) FILTER (position > 0))::INTEGER AS elements
FROM ${fixture_records}
GROUP BY response_id, league, year, fetched_at
