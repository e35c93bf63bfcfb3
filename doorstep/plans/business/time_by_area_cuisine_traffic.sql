SELECT
    area,
    cuisine_type,
    traffic_condition,
    round(avg(delivery_time_min)::DECIMAL(38, 10), 2)::DOUBLE AS avg_time
FROM deliveries
JOIN food_orders USING (delivery_id)
JOIN restaurants USING (restaurant_id)
GROUP BY ALL
ORDER BY ALL NULLS LAST
