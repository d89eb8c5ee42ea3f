-- needs: ranked_orders
SELECT
    order_id,
    count(*) AS copy_count,
    count(DISTINCT (customer_id, order_date, canal, flag_promo_pedido, order_net_amount,
                    order_gross_amount)) AS version_count,
    concat_ws(',',
        CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
        CASE WHEN count(DISTINCT [order_date]) > 1 THEN 'order_date' END,
        CASE WHEN count(DISTINCT [canal]) > 1 THEN 'canal' END,
        CASE WHEN count(DISTINCT [flag_promo_pedido]) > 1 THEN 'flag_promo_pedido' END,
        CASE WHEN count(DISTINCT [order_net_amount]) > 1 THEN 'order_net_amount' END,
        CASE WHEN count(DISTINCT [order_gross_amount]) > 1 THEN 'order_gross_amount' END
    ) AS differing_columns
FROM ranked_orders
GROUP BY order_id
HAVING version_count > 1
