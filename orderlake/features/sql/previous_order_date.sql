-- needs: clean_orders
SELECT
    order_id,
    customer_id,
    order_date,
    lag(order_date) OVER (
        PARTITION BY customer_id, order_date IS NULL ORDER BY order_date, order_id NULLS FIRST
    ) AS prev_order_date,
    CAST(order_date - prev_order_date AS INTEGER) AS gap_days
FROM clean_orders
WHERE canal = 'tradicional'
