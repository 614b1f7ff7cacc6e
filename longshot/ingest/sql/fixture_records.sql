-- Every rejected response at position 0, and every element of the others.
WITH responses AS (
    SELECT DISTINCT *, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'bad_status'
        WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
        WHEN json_type(body, '$.response') IS DISTINCT FROM 'ARRAY' THEN 'no_array'
    END AS reason
    FROM fixture_responses
), elements AS (
    SELECT response_id, league, year, fetched_at,
        unnest(listed) AS element, generate_subscripts(listed, 1)::INTEGER AS position
    FROM (
        SELECT *, json_extract(CASE WHEN reason IS NULL THEN body END, '$.response[*]') AS listed
        FROM responses
    )
), fields AS (
    SELECT *,
        [CASE WHEN json_type(element, path) = 'VARCHAR' THEN json_extract_string(element, path) END
         FOR path IN ['$.league.round', '$.teams.home.name', '$.teams.away.name']] AS texts,
        [CASE WHEN json_type(element, path) IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(element, path) AS BIGINT) END
         FOR path IN ['$.fixture.timestamp', '$.goals.home', '$.goals.away']] AS integers
    FROM elements
)
SELECT response_id, position, league, year, fetched_at,
    texts[1] AS round, texts[2] AS home_team, texts[3] AS away_team,
    CASE WHEN integers[1] BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(integers[1] * 1000000) END AS date,
    TRY_CAST(integers[2] AS INTEGER) AS home_goals, TRY_CAST(integers[3] AS INTEGER) AS away_goals,
    CASE WHEN round IS NULL THEN 'bad_round'
         WHEN date IS NULL THEN 'bad_time'
         WHEN home_team IS NULL OR away_team IS NULL THEN 'bad_team' END AS reason
FROM fields
UNION ALL BY NAME
SELECT response_id, 0 AS position, league, year, fetched_at, reason
FROM responses
WHERE reason IS NOT NULL
