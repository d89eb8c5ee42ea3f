-- Stated the long way, with each gap taken from the preceding order.
-- needs: fact_order_line, collapse_to_orders, anchor_date
WITH history AS (
    SELECT
        *,
        (FROM anchor_date) AS anchor,
        order_date > (FROM anchor_date) - INTERVAL 3 MONTH AS recent,
        order_date - lag(order_date) OVER (PARTITION BY canal, customer_id ORDER BY order_date)
            AS gap
    FROM collapse_to_orders
),
variety AS (
    SELECT canal, customer_id, count(DISTINCT product_category) AS categories
    FROM fact_order_line
    WHERE order_date > (FROM anchor_date) - INTERVAL 3 MONTH
    GROUP BY ALL
)
SELECT
    h.canal,
    h.customer_id,
    coalesce(sum(order_amount) FILTER (recent), 0) AS ventas_total_3m,
    count(order_id) FILTER (recent) AS frecuencia_pedidos_3m,
    coalesce(ventas_total_3m / nullif(frecuencia_pedidos_3m, 0), 0) AS ticket_promedio_3m,
    coalesce(count(*) FILTER (recent AND flag_promo_pedido > 0)
             / nullif(frecuencia_pedidos_3m, 0), 0) AS porcentaje_pedidos_promo_3m,
    max(order_date) AS last_order_date,
    CAST(max(anchor) - max(order_date) AS INTEGER) AS recencia_dias,
    coalesce(avg(gap), 0) AS dias_promedio_entre_pedidos,
    coalesce(max(categories), 0) AS variedad_categorias_3m
FROM history AS h
LEFT JOIN variety AS v
    ON v.canal IS NOT DISTINCT FROM h.canal AND v.customer_id IS NOT DISTINCT FROM h.customer_id
GROUP BY h.canal, h.customer_id
