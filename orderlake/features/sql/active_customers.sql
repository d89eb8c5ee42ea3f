-- needs: clean_orders, dim_customer, anchor_date
SELECT
    customer_id,
    c.customer_name,
    c.canal AS customer_canal,
    count(*) AS order_count,
    max(order_date) AS last_order_date,
    (FROM anchor_date) AS anchor_date
FROM clean_orders AS o
LEFT JOIN dim_customer AS c USING (customer_id)
WHERE o.canal = 'tradicional' AND order_id IS NOT NULL AND customer_id IS NOT NULL
  AND order_date > (FROM anchor_date) - INTERVAL 3 MONTH
GROUP BY customer_id, c.customer_name, c.canal
