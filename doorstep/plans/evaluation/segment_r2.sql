WITH segments AS (
    SELECT
        model,
        unnest(['traffic_level', 'weather', 'vehicle_type']) AS feature,
        unnest([coalesce(x, 'Unknown') FOR x IN [traffic_level, weather, vehicle_type]])
            AS category_value,
        y_true,
        y_pred
    FROM logged_predictions
    JOIN delivery_times USING (order_id)
    WHERE dataset = 'Test'
)
SELECT
    model,
    feature,
    category_value,
    count(*) AS n,
    CASE WHEN count(*) = 1 THEN NULL
        WHEN count(DISTINCT y_true) = 1 THEN bool_and(y_true = y_pred)::DOUBLE
        ELSE 1 - sum((y_true - y_pred) ^ 2) / regr_syy(y_true, y_pred) END AS r2
FROM segments
GROUP BY ALL
