WITH spending AS (
    SELECT area, cuisine_type, customer_id, count(*) AS n_orders, sum(order_value) AS total
    FROM food_orders
    JOIN restaurants USING (restaurant_id)
    GROUP BY ALL
)
SELECT
    area,
    cuisine_type,
    (row_number() OVER (market ORDER BY total DESC NULLS LAST, customer_id NULLS LAST))::INT
        AS place,
    customer_id,
    n_orders,
    total::DOUBLE AS total_order_value,
    (sum(total) OVER market)::DOUBLE AS market_value
FROM spending
WINDOW market AS (PARTITION BY area, cuisine_type)
QUALIFY place <= 20
