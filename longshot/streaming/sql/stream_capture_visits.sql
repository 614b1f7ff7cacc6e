WITH captures AS (
    SELECT DISTINCT seq, p.match_url, p.captured_at, kind
    FROM payloads p LEFT JOIN ${route_payloads} USING (seq)
), gaps AS (
    SELECT *,
        captured_at - lag(captured_at) OVER (PARTITION BY match_url ORDER BY captured_at) AS gap
    FROM captures
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 SECONDS) OVER (
        PARTITION BY match_url ORDER BY captured_at
    ) AS visit
    FROM gaps
)
SELECT match_url, min(captured_at) AS started_at, max(captured_at) AS ended_at,
    count(*) AS responses, count(*) FILTER (kind = 'odds') AS odds_responses,
    count(*) FILTER (kind = 'score') AS score_responses,
    odds_responses > 0 AND score_responses > 0 AS complete
FROM numbered
GROUP BY match_url, visit
