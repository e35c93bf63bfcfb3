SELECT
    model,
    dataset,
    count(*) AS n,
    CASE WHEN count(*) = 1 THEN NULL
        WHEN count(DISTINCT y_true) = 1 THEN bool_and(y_true = y_pred)::DOUBLE
        ELSE 1 - sum((y_true - y_pred) ^ 2) / regr_syy(y_true, y_pred) END AS r2,
    avg(abs(y_true - y_pred)) AS mae,
    avg(abs(y_true - y_pred) / greatest(abs(y_true), 2 ^ (-52))) AS mape,
    sqrt(avg((y_true - y_pred) ^ 2)) AS rmse
FROM logged_predictions
GROUP BY ALL
