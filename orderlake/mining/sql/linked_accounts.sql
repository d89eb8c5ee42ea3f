-- needs: dim_customer
WITH RECURSIVE accounts AS (FROM dim_customer WHERE customer_id IS NOT NULL),
links AS (
    SELECT a.customer_id AS a, b.customer_id AS b
    FROM accounts AS a JOIN accounts AS b USING (tax_id)
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts AS a JOIN accounts AS b USING (phone)
),
reachable AS (
    SELECT customer_id, customer_id AS other FROM accounts
    UNION
    SELECT customer_id, b FROM reachable JOIN links ON a = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY customer_id
