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
)
SELECT
    order_id,
    feature,
    x AS observed,
    (x - avg(x) OVER whole) / nullif(stddev_samp(x) OVER whole, 0) AS z_score
FROM numbers
WINDOW whole AS (PARTITION BY feature)
QUALIFY abs(z_score) > 3
