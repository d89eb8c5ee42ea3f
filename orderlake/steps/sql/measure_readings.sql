-- needs: typed_cells
SELECT *, CASE WHEN regexp_full_match(raw_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(trim(raw_value) AS DOUBLE))
               THEN try_cast(trim(raw_value) AS DOUBLE) END AS reading
FROM typed_cells
WHERE regexp_matches(column_name, 'qty|price|amount')
