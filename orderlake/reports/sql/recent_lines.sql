-- The traditional channel's lines in the last three months.
-- needs: fact_order_line, anchor_date
SELECT * FROM fact_order_line
WHERE qty_units IS NOT NULL AND canal = 'tradicional'
  AND order_date > (FROM anchor_date) - INTERVAL 3 MONTH
