-- needs: known_history, anchor_date
WITH RECURSIVE names AS (SELECT unnest(['inactive', 'occasional', 'regular']) AS state),
counts AS (
    SELECT
        bool_or(order_date <= cutoff) AS was_known,
        count(*) FILTER (order_date <= cutoff AND order_date > cutoff - INTERVAL 3 MONTH) AS before,
        count(*) FILTER (order_date > cutoff) AS after
    FROM (SELECT *, (FROM anchor_date) - INTERVAL 3 MONTH AS cutoff FROM known_history)
    GROUP BY customer_id
),
states AS (
    SELECT
        was_known,
        CASE WHEN before = 0 THEN 'inactive' WHEN before <= 2 THEN 'occasional' ELSE 'regular' END
            AS source,
        CASE WHEN after = 0 THEN 'inactive' WHEN after <= 2 THEN 'occasional' ELSE 'regular' END
            AS target
    FROM counts
),
moves AS (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM states WHERE was_known GROUP BY source, target
    UNION ALL
    SELECT state, state, CAST(state NOT IN (SELECT source FROM states WHERE was_known) AS DOUBLE)
    FROM names
),
projection AS (
    SELECT 0 AS quarter, state, CAST(count(target) AS DOUBLE) AS expected_customers
    FROM names LEFT JOIN states ON target = state GROUP BY state
    UNION ALL
    SELECT quarter + 1, target, sum(expected_customers * share)
    FROM projection JOIN moves ON source = state
    WHERE quarter < 8
    GROUP BY quarter, target
)
FROM projection
