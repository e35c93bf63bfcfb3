WITH errors AS (
    SELECT order_id, model, (y_true - y_pred) ^ 2 AS squared
    FROM logged_predictions
    WHERE dataset = 'Test'
)
SELECT
    a.model AS model_a,
    b.model AS model_b,
    count(*) AS n,
    sqrt(avg(a.squared)) AS rmse_a,
    sqrt(avg(b.squared)) AS rmse_b,
    avg(a.squared - b.squared) AS mean_gap,
    stddev_samp(a.squared - b.squared) / sqrt(count(*)) AS std_error,
    CASE WHEN abs(mean_gap) > 1.96 * std_error THEN if(mean_gap < 0, a.model, b.model) END
        AS better_model
FROM errors a JOIN errors b ON a.order_id = b.order_id AND a.model < b.model
GROUP BY a.model, b.model
