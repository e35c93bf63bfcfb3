SELECT restaurant_area, sum(order_value)::DOUBLE AS total
FROM deliveries
JOIN food_orders USING (delivery_id)
WHERE order_placed_at >= TIMESTAMP '2025-03-25'
GROUP BY ALL
ORDER BY total DESC NULLS LAST, restaurant_area NULLS LAST
LIMIT 1
