SELECT
    delivery_person_id,
    delivery_persons.name,
    is_active,
    12 * (2025 - year(hired_date)) + 6 - month(hired_date) AS months_experience,
    count(*) AS n_deliveries,
    round(avg(delivery_rating)::DECIMAL(38, 10), 2)::DOUBLE AS avg_rating,
    round(avg(delivery_time_min)::DECIMAL(38, 10), 2)::DOUBLE AS avg_delivery_time_min,
    round(avg(delivery_time_min - avg_preparation_time_min)::DECIMAL(38, 10), 2)::DOUBLE
        AS avg_actual_delivery_time_min,
    round(avg(delivery_distance_km)::DECIMAL(38, 10), 2)::DOUBLE AS avg_distance_km,
    round(avg(delivery_distance_km / nullif(delivery_time_min, 0))::DECIMAL(38, 11), 3)::DOUBLE
        AS avg_speed_km_per_min
FROM deliveries
JOIN food_orders USING (delivery_id)
JOIN restaurants USING (restaurant_id)
JOIN delivery_persons USING (delivery_person_id)
GROUP BY ALL
ORDER BY avg_speed_km_per_min DESC NULLS LAST, delivery_person_id
