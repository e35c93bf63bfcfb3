WITH both_sources AS (
    SELECT 'train' AS source, order_id AS row_id, *
    FROM delivery_times
    WHERE delivery_time_min > 0 AND delivery_time_min <= 300
        AND distance_km > 0 AND NOT isnan(distance_km)
    UNION ALL BY NAME
    SELECT 'new' AS source, request_id AS row_id, *
    FROM eta_requests
    WHERE distance_km > 0 AND NOT isnan(distance_km)
),
stats AS (
    SELECT
        avg(distance_km) AS mean_1,
        min(distance_km) AS lo_1,
        coalesce(nullif(max(distance_km) - lo_1, 0), 1) AS width_1,
        avg(preparation_time_min) AS mean_2,
        min(preparation_time_min) AS lo_2,
        coalesce(nullif(max(preparation_time_min) - lo_2, 0), 1) AS width_2,
        avg(courier_experience_yrs) AS mean_3,
        min(courier_experience_yrs) AS lo_3,
        coalesce(nullif(max(courier_experience_yrs) - lo_3, 0), 1) AS width_3
    FROM both_sources
    WHERE source = 'train'
)
SELECT
    source,
    row_id,
    (SELECT (distance_km - lo_1) / width_1 FROM stats) AS distance_km,
    (SELECT (preparation_time_min - lo_2) / width_2 FROM stats) AS preparation_time_min,
    (SELECT (courier_experience_yrs - lo_3) / width_3 FROM stats) AS courier_experience_yrs
FROM both_sources
