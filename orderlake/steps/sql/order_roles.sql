-- needs: clean_orders, anchor_date
SELECT
    order_id,
    customer_id,
    CASE WHEN canal IS DISTINCT FROM 'tradicional' THEN 'other_channel'
         WHEN order_date IS NULL THEN 'undated'
         WHEN order_date > (FROM anchor_date) - INTERVAL 3 MONTH THEN 'window'
         ELSE 'history' END AS role
FROM clean_orders
