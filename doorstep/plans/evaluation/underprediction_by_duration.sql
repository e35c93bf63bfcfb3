SELECT
    model,
    (30 * floor(y_true / 30))::BIGINT AS band_start,
    count(*) AS n,
    count(*) FILTER (y_pred < y_true) / n AS share_under,
    avg(y_true - y_pred) AS mean_error,
    sqrt(avg((y_true - y_pred) ^ 2)) AS rmse,
    sum((y_true - y_pred) ^ 2)
        / nullif(sum(sum((y_true - y_pred) ^ 2)) OVER (PARTITION BY model), 0) AS share_of_sse
FROM logged_predictions
WHERE dataset = 'Test'
GROUP BY model, band_start
