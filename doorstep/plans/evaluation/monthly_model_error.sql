WITH errors AS (
    SELECT model, strftime(ordered_at, '%Y%m')::BIGINT AS year_month, y_true - y_pred AS error
    FROM logged_predictions
    WHERE dataset = 'Test'
),
months AS (
    SELECT
        model,
        year_month,
        count(*) AS n,
        avg(error) AS mean_error,
        avg(abs(error)) AS mae,
        sqrt(avg(error ^ 2)) AS rmse,
        (SELECT sqrt(avg(past.error ^ 2)) FROM errors AS past
         WHERE past.model = errors.model AND past.year_month < errors.year_month) AS history_rmse
    FROM errors
    GROUP BY model, year_month
)
SELECT *, rmse / nullif(history_rmse, 0) AS rmse_ratio
FROM months
