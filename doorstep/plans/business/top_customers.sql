SELECT
    customer_id,
    count(*) AS n_deliveries,
    sum(order_value)::DOUBLE AS total_order_value,
    round(avg(order_value)::DECIMAL(38, 10), 2)::DOUBLE AS avg_order_value
FROM food_orders
GROUP BY ALL
ORDER BY total_order_value DESC NULLS LAST, customer_id NULLS LAST
LIMIT 20
