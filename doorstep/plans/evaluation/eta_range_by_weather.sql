WITH errors AS (
    SELECT model, coalesce(weather, 'Unknown') AS weather, dataset, y_true - y_pred AS error
    FROM logged_predictions
    JOIN delivery_times USING (order_id)
),
offsets AS (
    SELECT
        model,
        weather,
        count(*) AS n_train,
        list(error ORDER BY error)[ceil(count(*) / 20)::INT] AS low_offset,
        list(error ORDER BY error)[ceil(19 * count(*) / 20)::INT] AS high_offset
    FROM errors
    WHERE dataset = 'Train'
    GROUP BY ALL
)
SELECT
    offsets.*,
    count(*) FILTER (dataset = 'Test') AS n_test,
    avg((error BETWEEN low_offset AND high_offset)::INT) FILTER (dataset = 'Test') AS coverage
FROM offsets
JOIN errors USING (model, weather)
GROUP BY ALL
