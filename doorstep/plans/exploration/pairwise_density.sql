WITH plausible AS (
    FROM delivery_times
    WHERE delivery_time_min > 0 AND delivery_time_min <= 300
        AND distance_km > 0 AND NOT isnan(distance_km)
),
numbers AS (
    SELECT
        order_id,
        unnest([1, 2, 3, 8]) AS place,
        unnest(['distance_km', 'preparation_time_min', 'courier_experience_yrs',
                'delivery_time_min']) AS feature,
        unnest([distance_km, preparation_time_min, courier_experience_yrs, delivery_time_min]) AS x
    FROM plausible
),
levels AS (
    SELECT
        order_id,
        unnest([4, 5, 6, 7]) AS place,
        unnest(['weather', 'traffic_level', 'time_of_day', 'vehicle_type']) AS feature,
        unnest([coalesce(x, 'Unknown')
            FOR x IN [weather, traffic_level, time_of_day, vehicle_type]]) AS level
    FROM plausible
),
bounds AS (
    SELECT feature, min(x) AS lo, max(x) AS hi FROM numbers GROUP BY ALL
),
cells AS (
    SELECT order_id, place, feature, level AS cell FROM levels
    UNION ALL
    SELECT order_id, place, feature,
        if(lo = hi, 1, least(20, 1 + floor(20 * (x - lo) / (hi - lo))))::INT::VARCHAR
    FROM numbers
    JOIN bounds USING (feature)
    WHERE x IS NOT NULL
)
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    a.cell AS cell_a,
    b.cell AS cell_b,
    count(*) AS n
FROM cells AS a
JOIN cells AS b ON a.order_id = b.order_id AND a.place < b.place
GROUP BY ALL
