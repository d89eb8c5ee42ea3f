-- needs: channel_orders, anchor_date
FROM channel_orders WHERE order_date > (FROM anchor_date) - INTERVAL 3 MONTH
