-- needs: fact_order_line, dim_price_history
SELECT
    product_id,
    CAST(date_trunc('month', order_date) AS DATE) AS order_month,
    count(*) AS line_count,
    count(*) FILTER (abs(unit_price - price) > 0.005) AS off_list_lines,
    sum(qty_units * price) AS value_at_list,
    sum(qty_units * (unit_price - price)) AS price_gap
FROM fact_order_line
JOIN (
    SELECT *, try_cast(trim(list_price) AS DOUBLE) AS price
    FROM dim_price_history
    WHERE regexp_full_match(list_price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
) USING (product_id)
WHERE isfinite(price) AND unit_price IS NOT NULL
  AND order_date >= valid_from AND (is_current OR order_date < valid_to)
GROUP BY ALL
