-- needs: entity_columns
WITH cells AS (
    SELECT 'orders_header' AS table_name, column_name, nullif(value, '') AS value
    FROM (SELECT * EXCLUDE (file_name, delivered_at) FROM orders_header)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders_detail', column_name, nullif(value, '')
    FROM (SELECT * EXCLUDE (file_name, delivered_at) FROM orders_detail)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers', column_name, nullif(value, '')
    FROM (SELECT * EXCLUDE (file_name, delivered_at) FROM customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', column_name, nullif(value, '')
    FROM (SELECT * EXCLUDE (file_name, delivered_at) FROM products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
summary AS (
    SELECT
        table_name,
        column_name,
        count(*) AS row_count,
        count(*) - count(value) AS null_count,
        count(DISTINCT value) AS distinct_count,
        count(*) FILTER (starts_with(value, ' ') OR ends_with(value, ' ')) AS padded_count,
        CAST(max(length(value)) AS INTEGER) AS max_length
    FROM cells
    GROUP BY ALL
),
most_frequent AS (
    SELECT table_name, column_name, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY table_name, column_name, value
    QUALIFY row_number() OVER (
        PARTITION BY table_name, column_name ORDER BY count(*) DESC, value
    ) = 1
)
SELECT
    table_name,
    column_name,
    coalesce(row_count, 0) AS row_count,
    coalesce(null_count, 0) AS null_count,
    coalesce(distinct_count, 0) AS distinct_count,
    coalesce(padded_count, 0) AS padded_count,
    max_length,
    top_value,
    coalesce(top_count, 0) AS top_count
FROM (SELECT entity AS table_name, unnest(expected) AS column_name FROM entity_columns)
LEFT JOIN summary USING (table_name, column_name)
LEFT JOIN most_frequent USING (table_name, column_name)
