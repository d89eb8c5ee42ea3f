-- needs: clean_orders
SELECT
    *,
    order_gross_amount - order_net_amount AS discount,
    discount / nullif(order_gross_amount, 0) AS discount_share
FROM clean_orders
