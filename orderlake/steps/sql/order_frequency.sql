-- needs: dim_features
SELECT customer_id, frecuencia_pedidos_3m FROM dim_features
