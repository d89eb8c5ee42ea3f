-- needs: fact_order_line, collapse_to_orders, anchor_date
WITH history AS (
    SELECT *, order_date > (FROM anchor_date) - to_months(window_months) AS recent
    FROM (SELECT *, unnest([1, 3, 6, 12]) AS window_months FROM collapse_to_orders)
    WHERE canal = 'tradicional'
),
variety AS (
    SELECT window_months, customer_id, count(DISTINCT product_category) AS categories
    FROM (SELECT *, unnest([1, 3, 6, 12]) AS window_months FROM fact_order_line)
    WHERE canal = 'tradicional' AND order_date > (FROM anchor_date) - to_months(window_months)
    GROUP BY ALL
)
SELECT
    h.customer_id,
    h.window_months,
    coalesce(sum(order_amount) FILTER (recent), 0) AS ventas_total,
    count(order_id) FILTER (recent) AS frecuencia_pedidos,
    coalesce(ventas_total / nullif(frecuencia_pedidos, 0), 0) AS ticket_promedio,
    coalesce(count(*) FILTER (recent AND flag_promo_pedido > 0)
             / nullif(frecuencia_pedidos, 0), 0) AS porcentaje_pedidos_promo,
    coalesce(max(categories), 0) AS variedad_categorias
FROM history AS h
LEFT JOIN variety AS v
    ON v.window_months = h.window_months AND v.customer_id IS NOT DISTINCT FROM h.customer_id
GROUP BY h.customer_id, h.window_months
