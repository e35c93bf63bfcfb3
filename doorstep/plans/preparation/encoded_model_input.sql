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
),
levels AS (
    SELECT
        source,
        row_id,
        unnest([4, 5, 6, 7]) AS place,
        unnest(['weather', 'traffic_level', 'time_of_day', 'vehicle_type']) AS feature,
        unnest([coalesce(x, 'Unknown')
            FOR x IN [weather, traffic_level, time_of_day, vehicle_type]]) AS level
    FROM both_sources
),
kept AS (
    FROM (SELECT DISTINCT feature, level AS kept_level FROM levels WHERE source = 'train')
    QUALIFY
        row_number() OVER (PARTITION BY feature ORDER BY kept_level != 'Unknown', kept_level) > 1
),
one_hot AS (
    SELECT source, row_id, list((level = kept_level)::DOUBLE ORDER BY place, kept_level) AS dummies
    FROM levels
    JOIN kept USING (feature)
    GROUP BY ALL
)
SELECT
    source,
    row_id,
    (SELECT (coalesce(distance_km, mean_1) - lo_1) / width_1 FROM stats)
        AS distance_km,
    (SELECT (coalesce(preparation_time_min, mean_2) - lo_2) / width_2 FROM stats)
        AS preparation_time_min,
    (SELECT (coalesce(courier_experience_yrs, mean_3) - lo_3) / width_3 FROM stats)
        AS courier_experience_yrs,
    dummies,
    delivery_time_min::DOUBLE AS y_true
FROM both_sources
JOIN one_hot USING (source, row_id)
