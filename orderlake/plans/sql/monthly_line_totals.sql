-- Control totals of the raw order lines by the month of their delivery.
SELECT
    CAST(date_trunc('month', delivered_at) AS DATE) AS delivery_month,
    count(*) AS row_count,
    count(DISTINCT file_name) AS source_count,
    CAST(sum(len([f FOR f IN fields IF coalesce(f, '') = ''])) AS BIGINT) AS null_fields,
    CAST(sum(list_sum([coalesce(length(f), 0) FOR f IN fields])) AS BIGINT) AS char_count
FROM (
    SELECT file_name, delivered_at,
           list_value(*COLUMNS(* EXCLUDE (file_name, delivered_at))) AS fields
    FROM orders_detail
)
GROUP BY delivery_month
