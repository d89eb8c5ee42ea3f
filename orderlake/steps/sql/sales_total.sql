-- needs: dim_features
SELECT customer_id, ventas_total_3m FROM dim_features
