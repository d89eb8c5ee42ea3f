-- needs: clean_orders
WITH usual AS (
    SELECT customer_id, list_sort(list(order_net_amount))[(count(*) + 1) // 2] AS usual_amount
    FROM clean_orders
    GROUP BY customer_id
    HAVING count(*) >= 5
)
SELECT
    order_id, customer_id, order_net_amount, usual_amount, order_net_amount / usual_amount AS ratio
FROM clean_orders
JOIN usual USING (customer_id)
WHERE order_net_amount > 8 * usual_amount
