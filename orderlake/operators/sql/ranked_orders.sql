-- The valid order headers; copy_rank 1 is the copy of an order that is kept.
-- needs: typed_orders
SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY source_file DESC, customer_id DESC NULLS LAST, order_date DESC NULLS LAST,
             canal DESC NULLS LAST, flag_promo_pedido DESC NULLS LAST, order_net_amount DESC,
             order_gross_amount DESC NULLS LAST
) AS copy_rank
FROM typed_orders
WHERE order_net_amount > 0
