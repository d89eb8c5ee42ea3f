-- needs: channel_orders, anchor_date, dim_features
SELECT
    f.customer_id,
    ventas_total_3m AS sales,
    frecuencia_pedidos_3m AS orders,
    count(*) FILTER (flag_promo_pedido > 0 AND order_date > (FROM anchor_date) - INTERVAL 3 MONTH)
        AS promo_orders,
    variedad_categorias_3m AS categories,
    min(order_date) AS first_date,
    max(order_date) AS last_date,
    count(order_date) AS dated_orders
FROM dim_features AS f
JOIN channel_orders AS o ON o.customer_id IS NOT DISTINCT FROM f.customer_id
GROUP BY f.customer_id, ventas_total_3m, frecuencia_pedidos_3m, variedad_categorias_3m
