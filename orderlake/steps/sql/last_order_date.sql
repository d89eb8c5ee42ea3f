-- needs: dim_features
SELECT customer_id, last_order_date FROM dim_features
