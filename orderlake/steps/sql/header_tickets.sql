-- needs: channel_orders, anchor_date
SELECT
    customer_id,
    coalesce(avg(order_net_amount) FILTER (order_date > (FROM anchor_date) - INTERVAL 3 MONTH), 0)
        AS header_ticket
FROM channel_orders
GROUP BY customer_id
