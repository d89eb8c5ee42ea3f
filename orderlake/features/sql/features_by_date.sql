-- The features rebuilt from scratch at each month end, at the cutoff and at two named days.
-- needs: fact_order_line, collapse_to_orders, anchor_date, dim_date
WITH days AS (
    SELECT date AS as_of FROM dim_date WHERE date = last_day(date)
    UNION SELECT CAST(anchor_date - INTERVAL 3 MONTH AS DATE) FROM anchor_date
    UNION VALUES (DATE '2024-11-30'), (DATE '2025-02-28')
),
history AS (
    SELECT
        *,
        order_date > as_of - INTERVAL 3 MONTH AS recent,
        order_date - lag(order_date) OVER (PARTITION BY as_of, customer_id ORDER BY order_date)
            AS gap
    FROM collapse_to_orders
    JOIN days ON order_date <= as_of
    WHERE canal = 'tradicional'
),
variety AS (
    SELECT as_of, customer_id, count(DISTINCT product_category) AS categories
    FROM fact_order_line
    JOIN days ON order_date <= as_of AND order_date > as_of - INTERVAL 3 MONTH
    WHERE canal = 'tradicional'
    GROUP BY ALL
)
SELECT
    h.as_of,
    h.customer_id,
    coalesce(sum(order_amount) FILTER (recent), 0) AS ventas_total_3m,
    count(order_id) FILTER (recent) AS frecuencia_pedidos_3m,
    coalesce(ventas_total_3m / nullif(frecuencia_pedidos_3m, 0), 0) AS ticket_promedio_3m,
    coalesce(count(*) FILTER (recent AND flag_promo_pedido > 0)
             / nullif(frecuencia_pedidos_3m, 0), 0) AS porcentaje_pedidos_promo_3m,
    max(order_date) AS last_order_date,
    CAST(h.as_of - max(order_date) AS INTEGER) AS recencia_dias,
    coalesce(avg(gap), 0) AS dias_promedio_entre_pedidos,
    coalesce(max(categories), 0) AS variedad_categorias_3m
FROM history AS h
LEFT JOIN variety AS v ON v.as_of = h.as_of AND v.customer_id IS NOT DISTINCT FROM h.customer_id
GROUP BY h.as_of, h.customer_id
