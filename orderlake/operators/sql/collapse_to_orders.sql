-- needs: fact_order_line
SELECT
    order_id, customer_id, order_date, canal, flag_promo_pedido,
    max(order_net_amount_replicated) AS order_amount,
    count(qty_units) AS line_count,
    count(DISTINCT product_category) AS category_count
FROM fact_order_line
GROUP BY ALL
