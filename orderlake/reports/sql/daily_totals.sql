-- needs: clean_orders
SELECT
    order_date,
    canal,
    count(*) AS order_count,
    sum(order_net_amount) AS net_sales,
    count(*) FILTER (flag_promo_pedido > 0) AS promo_orders
FROM clean_orders
GROUP BY ALL
