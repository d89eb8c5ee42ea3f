-- needs: dim_features
SELECT customer_id, ticket_promedio_3m FROM dim_features
