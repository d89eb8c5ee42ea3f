-- needs: typed_orders, clean_orders, anchor_date
WITH reversals AS (
    FROM typed_orders
    WHERE order_id IS NOT NULL AND order_net_amount < 0
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY source_file DESC, customer_id DESC NULLS LAST, order_date DESC NULLS LAST,
                 canal DESC NULLS LAST, flag_promo_pedido DESC NULLS LAST, order_net_amount DESC,
                 order_gross_amount DESC NULLS LAST
    ) = 1
),
entries AS (
    SELECT o.*, coalesce(r.source_file > o.source_file, false) AS cancelled, false AS credit
    FROM clean_orders AS o
    LEFT JOIN reversals AS r ON r.order_id = o.order_id
    WHERE o.order_id IS NOT NULL
    UNION ALL
    SELECT r.* EXCLUDE (delivered_at), false, true
    FROM reversals AS r ANTI JOIN clean_orders USING (order_id)
)
SELECT
    customer_id,
    count(*) FILTER (NOT credit) AS order_count,
    coalesce(sum(order_net_amount) FILTER (NOT credit), 0) AS booked_sales,
    count(*) FILTER (cancelled) AS cancelled_orders,
    coalesce(sum(order_net_amount) FILTER (cancelled), 0) AS cancelled_sales,
    count(*) FILTER (credit) AS credit_notes,
    coalesce(sum(-order_net_amount) FILTER (credit), 0) AS credited_amount,
    round(booked_sales - cancelled_sales - credited_amount, 2) AS net_sales,
    order_count > cancelled_orders AS still_active
FROM entries, anchor_date
WHERE canal = 'tradicional'
  AND order_date > anchor_date - INTERVAL 3 MONTH AND order_date <= anchor_date
GROUP BY customer_id
