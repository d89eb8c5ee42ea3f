-- needs: features_with_outcomes, active_features
WITH long AS (
    UNPIVOT (
        SELECT 'baseline' AS side, round(COLUMNS('_3m$|dias')::DOUBLE, 6)
        FROM features_with_outcomes
        UNION ALL
        SELECT 'current', round(COLUMNS('_3m$|dias')::DOUBLE, 6) FROM active_features
    )
    ON COLUMNS(* EXCLUDE (side)) INTO NAME feature VALUE value
),
sides AS (
    SELECT
        feature,
        list(value ORDER BY value) FILTER (side = 'baseline') AS baseline,
        list(value) FILTER (side = 'current') AS latest,
        list_distinct([baseline[(k * len(baseline) + 9) // 10] FOR k IN range(1, 10)]) AS cuts
    FROM long
    GROUP BY feature
),
shares AS (
    SELECT
        feature,
        len(baseline) AS baseline_count,
        len(latest) AS current_count,
        CAST(len(cuts) + 1 AS INTEGER) AS bin_count,
        (len([v FOR v IN baseline IF len([c FOR c IN cuts IF c < v]) = bin]) + 0.5)
            / (baseline_count + 0.5 * bin_count) AS before,
        (len([v FOR v IN latest IF len([c FOR c IN cuts IF c < v]) = bin]) + 0.5)
            / (current_count + 0.5 * bin_count) AS after
    FROM (SELECT *, unnest(range(len(cuts) + 1)) AS bin FROM sides)
    WHERE baseline IS NOT NULL AND latest IS NOT NULL
)
SELECT
    feature, baseline_count, current_count, bin_count,
    sum((after - before) * ln(after / before)) AS psi
FROM shares
GROUP BY ALL
