SELECT
    strftime(order_placed_at, '%Y%m')::BIGINT AS year_month,
    count(*) AS n,
    avg(delivery_time_min) AS avg_time,
    avg(delivery_rating) AS avg_rating,
    CASE WHEN count(DISTINCT delivery_time_min) > 1 AND count(DISTINCT delivery_rating) > 1
        THEN corr(delivery_time_min, delivery_rating) END AS correlation,
    CASE WHEN count(DISTINCT delivery_time_min) > 1
        THEN regr_slope(delivery_rating, delivery_time_min) END AS rating_per_minute
FROM deliveries
WHERE delivery_time_min > 0 AND delivery_time_min <= 300
    AND delivery_rating IS NOT NULL AND order_placed_at IS NOT NULL
GROUP BY ALL
