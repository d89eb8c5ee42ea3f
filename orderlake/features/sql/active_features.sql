-- needs: dim_features
SELECT * FROM dim_features WHERE customer_id IS NOT NULL AND frecuencia_pedidos_3m > 0
