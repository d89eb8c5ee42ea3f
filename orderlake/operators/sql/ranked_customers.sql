-- Every delivered customer version; copy_rank 1 is the one that is kept.
SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY source_file DESC, customer_name DESC NULLS LAST, canal DESC NULLS LAST,
             sales_zone DESC NULLS LAST, tax_id DESC NULLS LAST, phone DESC NULLS LAST,
             notes DESC NULLS LAST
) AS copy_rank
FROM (
    SELECT nullif(COLUMNS(* EXCLUDE (file_name, delivered_at)), ''),
           file_name AS source_file, delivered_at
    FROM customers
)
