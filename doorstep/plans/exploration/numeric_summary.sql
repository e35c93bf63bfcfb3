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
    feature,
    count(x) AS n,
    round_even(round(100 * avg(x), 8), 0) / 100 AS mean,
    round_even(round(100 * median(x), 8), 0) / 100 AS median,
    round_even(stddev_samp(x), 2) AS std_dev,
    round_even(avg(x) - 3 * stddev_samp(x), 2) AS lower_bound,
    round_even(avg(x) + 3 * stddev_samp(x), 2) AS upper_bound
FROM numbers
GROUP BY feature
