-- needs: active_features
WITH worse AS (
    SELECT
        customer_id,
        count(*) OVER () AS n,
        rank() OVER (ORDER BY recencia_dias DESC) - 1 AS r,
        rank() OVER (ORDER BY frecuencia_pedidos_3m) - 1 AS f,
        rank() OVER (ORDER BY round(ventas_total_3m, 2)) - 1 AS m
    FROM active_features
)
SELECT
    customer_id,
    CAST(1 + 5 * r // n AS INTEGER) AS r_score,
    CAST(1 + 5 * f // n AS INTEGER) AS f_score,
    CAST(1 + 5 * m // n AS INTEGER) AS m_score,
    concat(r_score, f_score, m_score) AS segment
FROM worse
