WITH upserted AS MATERIALIZED (
    SELECT * REPLACE (home_score::VARCHAR AS home_score, away_score::VARCHAR AS away_score)
    FROM ${upsert_odds}
)
SELECT * FROM (
    WITH historical_odds AS (SELECT * FROM upserted),
    staged AS (
        SELECT 'stg_surprises_per_round' AS table_name, competition, surprises AS cell
        FROM ${stg_surprises_per_round}
        UNION ALL
        SELECT 'stg_surprises_per_club', competition, surprises FROM ${stg_surprises_per_club}
        UNION ALL
        SELECT 'stg_favourites_success_per_round', competition, success
        FROM ${stg_favourites_success_per_round}
    )
    SELECT table_name, competition, count(*) AS row_count, 1 AS value_columns,
        sum(cell)::BIGINT AS total
    FROM staged
    GROUP BY table_name, competition
    UNION ALL
    SELECT table_name, competition, count(DISTINCT row_key),
        max(max(column_position)) OVER (PARTITION BY table_name), sum(cell)::BIGINT
    FROM ${fact_cells}
    GROUP BY table_name, competition
)
