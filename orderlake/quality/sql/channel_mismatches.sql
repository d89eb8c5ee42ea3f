-- needs: clean_orders, dim_customer, anchor_date
SELECT
    o.canal AS order_canal,
    c.canal AS account_canal,
    count(DISTINCT customer_id) AS customer_count,
    count(*) AS order_count,
    sum(order_net_amount) AS net_amount,
    o.canal IS DISTINCT FROM c.canal AS differs
FROM clean_orders AS o
LEFT JOIN dim_customer AS c USING (customer_id)
WHERE order_date > (FROM anchor_date) - INTERVAL 3 MONTH
GROUP BY o.canal, c.canal
