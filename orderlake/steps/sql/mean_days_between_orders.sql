-- needs: dim_features
SELECT customer_id, dias_promedio_entre_pedidos FROM dim_features
