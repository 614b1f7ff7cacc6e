SELECT *, count(*) OVER (PARTITION BY id) AS urls
FROM (
    SELECT DISTINCT match_url,
        regexp_extract(match_url, '(?s)^(?:[^/]*/){0,6}(?:.*-)?([^/]*)', 1) AS id
    FROM payloads
)
