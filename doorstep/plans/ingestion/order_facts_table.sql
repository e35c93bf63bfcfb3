SELECT
    order_id, delivery_id, restaurant_id, delivery_person_id,
    customer_area, area, cuisine_type, traffic_condition, weather_condition,
    order_value, delivery_rating, delivery_time_min, delivery_distance_km,
    strftime(order_placed_at, '%Y%m')::BIGINT AS year_month,
    if(isodow(order_placed_at) >= 6, 'Weekend', 'Weekday') AS day_type,
    delivery_time_min - avg_preparation_time_min AS actual_delivery_time_min,
    delivery_distance_km / nullif(delivery_time_min, 0) AS speed_km_per_min
FROM deliveries
JOIN food_orders USING (delivery_id)
JOIN restaurants USING (restaurant_id)
