-- needs: ranked_orders, ranked_lines, features_by_date
WITH early_orders AS (
    SELECT * FROM ranked_orders
    WHERE delivered_at < TIMESTAMP '2025-03-04'
    QUALIFY copy_rank = min(copy_rank) OVER (PARTITION BY order_id)
),
early_lines AS (
    SELECT * FROM ranked_lines
    WHERE delivered_at < TIMESTAMP '2025-03-04'
    QUALIFY copy_rank = min(copy_rank) OVER (PARTITION BY order_id, line_id)
),
published AS (
    SELECT
        customer_id,
        coalesce(sum(amount) FILTER (order_date > DATE '2024-11-28'), 0) AS sales,
        count(order_id) FILTER (order_date > DATE '2024-11-28') AS orders,
        max(order_date) AS last_date
    FROM early_orders
    LEFT JOIN (
        SELECT order_id, max(order_net_amount_replicated) AS amount FROM early_lines GROUP BY ALL
    ) USING (order_id)
    WHERE canal = 'tradicional' AND order_date <= DATE '2025-02-28'
    GROUP BY customer_id
)
SELECT
    coalesce(b.customer_id, a.customer_id) AS customer_id,
    CASE WHEN b.orders IS NULL THEN 'added'
         WHEN a.as_of IS NULL THEN 'removed'
         WHEN b.orders <> a.frecuencia_pedidos_3m OR b.last_date <> a.last_order_date
              OR abs(b.sales - a.ventas_total_3m) > 0.005 THEN 'changed' END AS change,
    b.sales AS sales_before,
    a.ventas_total_3m AS sales_after,
    b.orders AS orders_before,
    a.frecuencia_pedidos_3m AS orders_after,
    b.last_date AS last_date_before,
    a.last_order_date AS last_date_after
FROM published AS b
FULL JOIN (FROM features_by_date WHERE as_of = DATE '2025-02-28') AS a
    ON a.customer_id IS NOT DISTINCT FROM b.customer_id
WHERE change IS NOT NULL
