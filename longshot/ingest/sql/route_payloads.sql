SELECT DISTINCT seq, match_url, response_url, captured_at,
    CASE WHEN contains(response_url, 'match-event') THEN 'odds'
         WHEN contains(response_url, 'postmatch-score') THEN 'score' END AS kind
FROM payloads
WHERE contains(response_url, '.dat')
