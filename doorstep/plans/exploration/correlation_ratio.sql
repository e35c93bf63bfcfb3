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
centred AS (
    SELECT
        levels.feature AS categorical_feature,
        numbers.feature AS numeric_feature,
        x,
        avg(x) OVER (PARTITION BY levels.feature, numbers.feature, level) AS level_mean,
        avg(x) OVER (PARTITION BY levels.feature, numbers.feature) AS overall_mean
    FROM levels
    JOIN numbers USING (order_id)
)
SELECT
    categorical_feature,
    numeric_feature,
    count(x) AS n,
    coalesce(sqrt(sum((level_mean - overall_mean) ^ 2) FILTER (x IS NOT NULL)
        / nullif(sum((x - overall_mean) ^ 2), 0)), 0) AS ratio
FROM centred
GROUP BY ALL
