SELECT
    12 * (year(order_placed_at) - year(hired_date)) + month(order_placed_at) - month(hired_date)
        AS months_experience,
    count(DISTINCT delivery_person_id) AS n_couriers,
    count(*) AS n_deliveries,
    avg(delivery_rating) AS avg_rating,
    avg(delivery_time_min) AS avg_delivery_time_min,
    avg(delivery_distance_km / nullif(delivery_time_min, 0)) AS avg_speed_km_per_min
FROM deliveries
JOIN delivery_persons USING (delivery_person_id)
GROUP BY ALL
