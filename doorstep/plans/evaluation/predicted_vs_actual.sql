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
),
points AS (
    FROM segments
    UNION ALL
    SELECT model, 'all', 'all', y_true, y_pred FROM logged_predictions WHERE dataset = 'Test'
),
scaled AS (
    SELECT
        *,
        min(least(y_true, y_pred)) OVER panel AS lo,
        max(greatest(y_true, y_pred)) OVER panel AS hi
    FROM points
    WINDOW panel AS (PARTITION BY model, feature, category_value)
)
SELECT
    model,
    feature,
    category_value,
    lo,
    hi,
    if(lo = hi, 1, least(20, 1 + floor(20 * (y_true - lo) / (hi - lo))))::INT AS true_bin,
    if(lo = hi, 1, least(20, 1 + floor(20 * (y_pred - lo) / (hi - lo))))::INT AS pred_bin,
    count(*) AS n
FROM scaled
GROUP BY ALL
