-- needs: dim_customer, dim_features
SELECT
    sales_zone,
    count(*) AS account_count,
    count(*) FILTER (frecuencia_pedidos_3m > 0) AS active_count,
    count(*) FILTER (frecuencia_pedidos_3m = 0) AS lapsed_count,
    count(*) FILTER (frecuencia_pedidos_3m IS NULL) AS never_count,
    active_count / account_count AS active_share,
    coalesce(sum(ventas_total_3m), 0) AS sales_3m
FROM dim_customer
LEFT JOIN dim_features USING (customer_id)
WHERE customer_id IS NOT NULL AND canal = 'tradicional'
GROUP BY sales_zone
