WITH plausible AS (
    FROM delivery_times
    WHERE delivery_time_min > 0 AND delivery_time_min <= 300
        AND distance_km > 0 AND NOT isnan(distance_km)
),
readings AS (
    SELECT
        delivery_time_min AS minutes,
        unnest(['weather', 'traffic_level', 'time_of_day', 'vehicle_type',
                'preparation_time_min', 'courier_experience_yrs']) AS feature,
        unnest([weather IS NULL, traffic_level IS NULL, time_of_day IS NULL, vehicle_type IS NULL,
                preparation_time_min IS NULL, courier_experience_yrs IS NULL]) AS missing
    FROM plausible
)
SELECT
    feature,
    count(*) FILTER (missing) AS n_missing,
    count(*) FILTER (NOT missing) AS n_present,
    avg(minutes) FILTER (missing) AS avg_time_missing,
    avg(minutes) FILTER (NOT missing) AS avg_time_present,
    avg_time_missing - avg_time_present AS extra_minutes,
    sqrt(var_samp(minutes) FILTER (missing) / n_missing
        + var_samp(minutes) FILTER (NOT missing) / n_present) AS std_error
FROM readings
GROUP BY feature
