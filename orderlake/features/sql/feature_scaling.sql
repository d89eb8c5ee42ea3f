-- needs: active_features
WITH long AS (
    UNPIVOT (SELECT customer_id, COLUMNS('_3m$|dias')::DOUBLE FROM active_features)
    ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME feature VALUE value
)
SELECT
    customer_id,
    feature,
    value,
    CASE WHEN max(value) OVER f = min(value) OVER f THEN 0
         ELSE (value - avg(value) OVER f) / stddev_pop(value) OVER f END AS z_score,
    CASE WHEN max(value) OVER f = min(value) OVER f THEN 0
         ELSE (value - min(value) OVER f) / (max(value) OVER f - min(value) OVER f) END AS min_max
FROM long
WINDOW f AS (PARTITION BY feature)
