-- needs: dim_features
SELECT customer_id, recencia_dias FROM dim_features
