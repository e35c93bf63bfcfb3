WITH plausible AS (
    FROM delivery_times
    WHERE delivery_time_min > 0 AND delivery_time_min <= 300
        AND distance_km > 0 AND NOT isnan(distance_km)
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
margins AS (
    SELECT place, feature, level, count(*) AS n FROM levels GROUP BY ALL
),
occupied AS (
    SELECT a.feature AS fa, b.feature AS fb, a.level AS la, b.level AS lb, count(*) AS n
    FROM levels AS a
    JOIN levels AS b USING (order_id)
    GROUP BY ALL
)
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    a.level AS level_a,
    b.level AS level_b,
    coalesce(occupied.n, 0) AS n
FROM margins AS a
JOIN margins AS b ON a.place < b.place
LEFT JOIN occupied ON fa = a.feature AND fb = b.feature AND la = a.level AND lb = b.level
