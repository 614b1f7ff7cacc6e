WITH stems AS (
    SELECT *, 'https://odds.example/football/' || country || '/' || competition AS stem FROM leagues
), urls AS (
    SELECT league_key, '2025-2026' AS season, 'current' AS mode,
        stem || unnest(['/', '/results/']) AS url
    FROM stems
    UNION
    SELECT league_key, season, 'historic', stem || '-' || season || '/results/'
    FROM stems JOIN fixtures USING (league)
    WHERE season <> '2025-2026'
)
SELECT urls.*, count(DISTINCT listing_id) AS landed_pages, max(fetched_at) AS last_fetched_at
FROM urls LEFT JOIN listing_pages USING (url)
GROUP BY ALL
