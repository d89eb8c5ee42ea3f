-- needs: clean_orders
WITH delays AS (
    SELECT order_date, order_net_amount, first_seen - order_date AS delay
    FROM clean_orders
    JOIN (
        SELECT order_id, CAST(min(delivered_at) AS DATE) AS first_seen
        FROM orders_header
        GROUP BY ALL
    ) USING (order_id)
    WHERE order_date IS NOT NULL
)
SELECT
    CAST(date_trunc('month', order_date) AS DATE) AS order_month,
    count(*) AS order_count,
    count(*) FILTER (delay > 7) AS late_count,
    coalesce(sum(order_net_amount) FILTER (delay > 7), 0) AS late_amount,
    CAST(median(delay) AS DOUBLE) AS median_delay,
    CAST(max(delay) AS INTEGER) AS max_delay
FROM delays
GROUP BY ALL
