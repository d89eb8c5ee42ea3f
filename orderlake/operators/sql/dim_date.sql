-- needs: clean_orders
SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE)
    AS date
FROM clean_orders
