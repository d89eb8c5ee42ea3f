SELECT * EXCLUDE (file_name, delivered_at), file_name AS source_file FROM orders_header
