-- needs: clean_orders, anchor_date
SELECT order_id, order_date, CAST((FROM anchor_date) - order_date AS INTEGER) AS age_days
FROM clean_orders
