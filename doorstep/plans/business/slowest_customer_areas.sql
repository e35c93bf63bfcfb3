SELECT
    customer_area,
    round(avg(delivery_time_min)::DECIMAL(38, 10), 2)::DOUBLE AS avg_time
FROM deliveries
WHERE order_placed_at >= TIMESTAMP '2025-05-26'
GROUP BY ALL
ORDER BY avg_time DESC NULLS LAST, customer_area NULLS LAST
LIMIT 5
