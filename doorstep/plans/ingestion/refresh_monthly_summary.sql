WITH reports AS (
    SELECT
        *,
        strftime(order_placed_at, '%Y%m')::BIGINT AS year_month,
        recorded_at >= TIMESTAMP '2025-06-01' AS in_second_load
    FROM deliveries
),
after_first AS (
    SELECT DISTINCT ON (delivery_id) * FROM reports WHERE NOT in_second_load
    ORDER BY delivery_id, recorded_at DESC
),
after_second AS (
    SELECT DISTINCT ON (delivery_id) * FROM reports ORDER BY delivery_id, recorded_at DESC
),
touched AS (
    SELECT DISTINCT coalesce(year_month, 0) AS month
    FROM (FROM after_first UNION ALL FROM after_second)
    WHERE delivery_id IN (SELECT delivery_id FROM reports WHERE in_second_load)
)
SELECT
    year_month,
    count(*) AS n_deliveries,
    round(avg(delivery_rating)::DECIMAL(38, 10), 2)::DOUBLE AS avg_rating,
    round(avg(delivery_time_min)::DECIMAL(38, 10), 2)::DOUBLE AS avg_delivery_time_min,
    round(avg(delivery_distance_km)::DECIMAL(38, 10), 2)::DOUBLE AS avg_distance_km,
    round(avg(delivery_distance_km / nullif(delivery_time_min, 0))::DECIMAL(38, 11), 3)::DOUBLE
        AS avg_speed_km_per_min,
    bool_or(coalesce(year_month, 0) IN (FROM touched)) AS refreshed
FROM after_second
GROUP BY year_month
