-- needs: features_by_date, dim_date
SELECT * RENAME (as_of AS snapshot_date)
FROM features_by_date
WHERE as_of = last_day(as_of) AND as_of IN (FROM dim_date)
