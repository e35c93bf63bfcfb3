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
train AS (
    FROM both_sources WHERE source = 'train'
)
SELECT
    source,
    row_id,
    coalesce(preparation_time_min, (SELECT avg(preparation_time_min) FROM train))
        AS preparation_time_min,
    coalesce(courier_experience_yrs, (SELECT avg(courier_experience_yrs) FROM train))
        AS courier_experience_yrs
FROM both_sources
