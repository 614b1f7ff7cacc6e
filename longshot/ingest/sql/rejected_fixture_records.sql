SELECT response_id, position, league, year, reason
FROM ${fixture_records}
WHERE reason IS NOT NULL
