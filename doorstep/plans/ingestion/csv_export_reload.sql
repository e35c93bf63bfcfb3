SELECT
    order_id,
    nullif(delivery_id, '') AS delivery_id,
    nullif(restaurant_id, '') AS restaurant_id,
    nullif(customer_id, '') AS customer_id,
    order_value,
    items_count,
    nullif(name, '') AS name,
    nullif(area, '') AS area,
    nullif(cuisine_type, '') AS cuisine_type,
    avg_preparation_time_min
FROM food_orders
LEFT JOIN restaurants USING (restaurant_id)
