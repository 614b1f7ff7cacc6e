WITH cells AS (SELECT * FROM ${fact_cells}),
sizes AS (
    SELECT table_name, count(DISTINCT (competition, row_key)) AS row_count FROM cells GROUP BY ALL
)
SELECT table_name, column_name, column_position, row_count,
    count(cell) AS filled_cells, sum(cell)::BIGINT AS total
FROM cells JOIN sizes USING (table_name)
GROUP BY ALL
