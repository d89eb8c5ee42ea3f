-- needs: anchor_date
SELECT date
FROM (SELECT *, anchor_date - CAST(unnest(range(96)) AS INTEGER) AS date FROM anchor_date)
WHERE date > anchor_date - INTERVAL 3 MONTH
