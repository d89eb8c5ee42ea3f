-- The columns that each entity's files should have.
SELECT entity, string_split(names, ',') AS expected
FROM (VALUES
    ('orders_header', 'order_id,customer_id,order_date,canal,flag_promo_pedido,'
                      || 'order_net_amount,order_gross_amount'),
    ('orders_detail', 'order_id,line_id,product_id,product_category,qty_units,unit_price,'
                      || 'discount_amount,promo_flag,line_net_amount,order_net_amount_replicated'),
    ('customers', 'customer_id,customer_name,canal,sales_zone,tax_id,phone,notes'),
    ('products', 'product_id,product_name,product_category,brand,list_price,description')
) AS entities(entity, names)
