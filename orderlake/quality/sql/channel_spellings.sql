-- needs: clean_orders
SELECT
    canal,
    translate(trim(canal, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS normalized,
    coalesce(normalized = 'tradicional' AND canal <> 'tradicional', false) AS missed,
    count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(order_net_amount) AS net_amount
FROM clean_orders
GROUP BY canal
