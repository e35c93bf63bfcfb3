WITH findings (table_name, check_name, n_rows, n_failed) AS (
    SELECT 'deliveries', 'missing_value', count(*),
        count(*) - (SELECT count(*) FROM deliveries WHERE COLUMNS(*) IS NOT NULL)
    FROM deliveries
    UNION ALL
    SELECT 'food_orders', 'missing_value', count(*),
        count(*) - (SELECT count(*) FROM food_orders WHERE COLUMNS(*) IS NOT NULL)
    FROM food_orders
    UNION ALL
    SELECT 'restaurants', 'missing_value', count(*),
        count(*) - (SELECT count(*) FROM restaurants WHERE COLUMNS(*) IS NOT NULL)
    FROM restaurants
    UNION ALL
    SELECT 'delivery_persons', 'missing_value', count(*),
        count(*) - (SELECT count(*) FROM delivery_persons WHERE COLUMNS(*) IS NOT NULL)
    FROM delivery_persons
    UNION ALL
    SELECT 'deliveries', 'repeated_row', count(*),
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deliveries))
    FROM deliveries
    UNION ALL
    SELECT 'food_orders', 'repeated_row', count(*),
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM food_orders))
    FROM food_orders
    UNION ALL
    SELECT 'deliveries', 'conflicting_key', count(*),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM deliveries))
            - count(DISTINCT delivery_id)
    FROM deliveries
    UNION ALL
    SELECT 'deliveries', 'bad_time', count(*),
        count(*) FILTER (delivery_time_min <= 0 OR delivery_time_min > 300)
    FROM deliveries
    UNION ALL
    SELECT 'deliveries', 'bad_distance', count(*),
        count(*) FILTER (delivery_distance_km <= 0)
    FROM deliveries
    UNION ALL
    SELECT 'deliveries', 'unknown_courier', count(*),
        count(*) FILTER (delivery_person_id IS NOT NULL AND NOT EXISTS (
            FROM delivery_persons AS other
            WHERE other.delivery_person_id = checked.delivery_person_id))
    FROM deliveries AS checked
    UNION ALL
    SELECT 'deliveries', 'no_order', count(*),
        count(*) FILTER (delivery_id IS NOT NULL AND NOT EXISTS (
            FROM food_orders AS other
            WHERE other.delivery_id = checked.delivery_id))
    FROM deliveries AS checked
    UNION ALL
    SELECT 'food_orders', 'bad_amount', count(*),
        count(*) FILTER (order_value <= 0 OR items_count <= 0)
    FROM food_orders
    UNION ALL
    SELECT 'food_orders', 'unknown_delivery', count(*),
        count(*) FILTER (delivery_id IS NOT NULL AND NOT EXISTS (
            FROM deliveries AS other
            WHERE other.delivery_id = checked.delivery_id))
    FROM food_orders AS checked
    UNION ALL
    SELECT 'food_orders', 'unknown_restaurant', count(*),
        count(*) FILTER (restaurant_id IS NOT NULL AND NOT EXISTS (
            FROM restaurants AS other
            WHERE other.restaurant_id = checked.restaurant_id))
    FROM food_orders AS checked
)
FROM findings
