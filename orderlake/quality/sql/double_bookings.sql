-- needs: clean_orders
SELECT
    order_id, customer_id, order_date, canal, order_net_amount,
    min(order_id) OVER alike AS original_id,
    count(*) OVER alike AS booking_count
FROM clean_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
  AND canal IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, order_date, canal, order_net_amount)
QUALIFY order_id <> original_id
