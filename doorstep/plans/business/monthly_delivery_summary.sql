SELECT
    strftime(order_placed_at, '%Y%m')::BIGINT AS year_month,
    count(*) AS n_deliveries,
    round(avg(delivery_rating)::DECIMAL(38, 10), 2)::DOUBLE AS avg_rating,
    round(avg(delivery_time_min)::DECIMAL(38, 10), 2)::DOUBLE AS avg_delivery_time_min,
    round(avg(delivery_distance_km)::DECIMAL(38, 10), 2)::DOUBLE AS avg_distance_km,
    round(avg(delivery_distance_km / nullif(delivery_time_min, 0))::DECIMAL(38, 11), 3)::DOUBLE
        AS avg_speed_km_per_min
FROM deliveries
GROUP BY ALL
ORDER BY ALL NULLS LAST
