-- needs: features_by_date
SELECT * EXCLUDE (as_of) FROM features_by_date WHERE as_of = DATE '2024-11-30'
