-- needs: dim_features
SELECT customer_id, porcentaje_pedidos_promo_3m FROM dim_features
