SELECT
    model,
    sqrt(avg((y_true - y_pred) ^ 2) FILTER (dataset = 'Train')) AS train_rmse,
    sqrt(avg((y_true - y_pred) ^ 2) FILTER (dataset = 'Test')) AS test_rmse,
    test_rmse - train_rmse AS overfit_gap,
    (row_number() OVER (ORDER BY test_rmse, model))::INT AS place,
    place = 1 AS is_champion
FROM logged_predictions
GROUP BY model
HAVING test_rmse IS NOT NULL
