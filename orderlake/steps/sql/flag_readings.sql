-- needs: typed_cells
SELECT *, CASE WHEN regexp_full_match(raw_value, ' *[+-]?\d+ *')
               THEN try_cast(trim(raw_value) AS INTEGER) END AS reading
FROM typed_cells
WHERE column_name LIKE '%flag%'
