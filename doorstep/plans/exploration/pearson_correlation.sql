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
    a.feature AS feature_a,
    b.feature AS feature_b,
    count(a.x + b.x) AS n,
    nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM numbers AS a
JOIN numbers AS b ON a.order_id = b.order_id AND a.place < b.place
GROUP BY ALL
