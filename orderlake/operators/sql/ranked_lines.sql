-- The valid order lines; copy_rank 1 is the copy of a line that is kept.
-- needs: typed_lines
SELECT *, row_number() OVER (
    PARTITION BY order_id, line_id
    ORDER BY source_file DESC, product_id DESC NULLS LAST, product_category DESC NULLS LAST,
             qty_units DESC, unit_price DESC NULLS LAST, discount_amount DESC NULLS LAST,
             promo_flag DESC NULLS LAST, line_net_amount DESC NULLS LAST,
             order_net_amount_replicated DESC NULLS LAST
) AS copy_rank
FROM typed_lines
WHERE qty_units > 0
