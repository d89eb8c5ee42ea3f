-- needs: features_by_date, dim_features, anchor_date
SELECT
    customer_id,
    earlier.as_of AS cutoff_date,
    earlier.* EXCLUDE (customer_id, as_of),
    later.frecuencia_pedidos_3m AS next_orders,
    later.ventas_total_3m AS next_sales,
    later.frecuencia_pedidos_3m = 0 AS churned
FROM features_by_date AS earlier
JOIN dim_features AS later USING (customer_id)
WHERE earlier.as_of = (FROM anchor_date) - INTERVAL 3 MONTH AND earlier.frecuencia_pedidos_3m > 0
