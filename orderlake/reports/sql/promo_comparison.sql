-- needs: fact_order_line
SELECT
    product_category,
    coalesce(promo_flag > 0, false) AS promoted,
    count(*) AS line_count,
    avg(qty_units) AS units_per_line,
    avg(unit_price) AS mean_unit_price,
    coalesce(sum(line_net_amount), 0) AS net_sales,
    coalesce(sum(discount_amount), 0) AS discount_total,
    CASE WHEN net_sales + discount_total > 0
         THEN discount_total / (net_sales + discount_total) END AS discount_rate
FROM fact_order_line
WHERE qty_units IS NOT NULL AND canal = 'tradicional'
GROUP BY product_category, promoted
