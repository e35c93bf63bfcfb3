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
kept AS (
    FROM (SELECT DISTINCT feature, level AS kept_level FROM levels WHERE source = 'train')
    QUALIFY
        row_number() OVER (PARTITION BY feature ORDER BY kept_level != 'Unknown', kept_level) > 1
)
SELECT
    source,
    row_id,
    list((level = kept_level)::DOUBLE ORDER BY place, kept_level) AS dummies,
    coalesce(list(feature || '_' || level ORDER BY place) FILTER (level = kept_level), [])
        AS hot_columns
FROM levels
JOIN kept USING (feature)
GROUP BY ALL
