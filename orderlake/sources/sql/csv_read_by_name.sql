-- needs: landed_lines
WITH headers AS (
    SELECT file_name, [
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FOR name IN fields
    ] AS names
    FROM landed_lines
    WHERE is_header
)
SELECT
    file_name,
    line_no,
    fields[list_position(names, 'customer_id')] AS customer_id,
    fields[list_position(names, 'customer_name')] AS customer_name,
    fields[list_position(names, 'canal')] AS canal,
    fields[list_position(names, 'sales_zone')] AS sales_zone,
    fields[list_position(names, 'tax_id')] AS tax_id,
    fields[list_position(names, 'phone')] AS phone,
    fields[list_position(names, 'notes')] AS notes
FROM landed_lines
JOIN headers USING (file_name)
WHERE entity = 'customers' AND NOT is_header AND line_text <> header
