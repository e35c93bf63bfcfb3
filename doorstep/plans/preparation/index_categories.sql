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
dictionary AS (
    SELECT feature, level, row_number() OVER (PARTITION BY feature ORDER BY level) - 1 AS code
    FROM (SELECT DISTINCT feature, level FROM levels WHERE source = 'train')
),
coded AS (
    SELECT
        levels.*,
        coalesce(code, (SELECT count(*) FROM dictionary AS d WHERE d.feature = levels.feature))::INT
            AS code
    FROM levels
    LEFT JOIN dictionary USING (feature, level)
)
SELECT
    feature,
    level AS category_value,
    code,
    count(*) FILTER (source = 'train') AS n_train,
    count(*) FILTER (source = 'new') AS n_new
FROM coded
GROUP BY ALL
