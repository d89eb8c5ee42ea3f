-- Each text of the ten typed columns, with the number of rows that hold it.
SELECT column_name, raw_value, count(*) AS row_count
FROM (
    SELECT column_name, raw_value FROM orders_header
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS('date|flag|amount')))
    UNION ALL
    SELECT column_name, raw_value FROM orders_detail
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS('qty|price|flag|amount')))
)
GROUP BY ALL
