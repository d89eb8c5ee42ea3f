-- needs: dim_features
SELECT customer_id, variedad_categorias_3m FROM dim_features
