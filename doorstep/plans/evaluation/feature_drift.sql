WITH both_sources AS (
    SELECT NULL::BIGINT AS year_month, *
    FROM delivery_times
    WHERE delivery_time_min > 0 AND delivery_time_min <= 300
    UNION ALL BY NAME
    SELECT strftime(requested_at, '%Y%m')::BIGINT AS year_month, * FROM eta_requests
),
readings AS (
    SELECT
        year_month,
        unnest(['distance_km', 'preparation_time_min', 'courier_experience_yrs',
                'weather', 'traffic_level', 'time_of_day', 'vehicle_type']) AS feature,
        unnest([distance_km, preparation_time_min, courier_experience_yrs]) AS x,
        unnest([NULL, NULL, NULL]::VARCHAR[]
            || [coalesce(c, 'Unknown')
                FOR c IN [weather, traffic_level, time_of_day, vehicle_type]]) AS level
    FROM both_sources
    WHERE distance_km > 0 AND NOT isnan(distance_km)
),
counts AS (
    SELECT
        feature,
        months.year_month,
        x,
        level,
        count(coalesce(x::VARCHAR, level)) FILTER (readings.year_month IS NULL) AS train,
        count(coalesce(x::VARCHAR, level)) FILTER (readings.year_month IS NOT NULL) AS new
    FROM (SELECT DISTINCT year_month FROM readings) AS months
    JOIN readings ON coalesce(readings.year_month, months.year_month) = months.year_month
    GROUP BY ALL
),
gaps AS (
    SELECT
        *,
        nullif(sum(train) OVER whole, 0) AS all_train,
        nullif(sum(new) OVER whole, 0) AS all_new,
        abs(train / all_train - new / all_new) AS gap,
        abs(sum(train) OVER (whole ORDER BY x) / all_train
            - sum(new) OVER (whole ORDER BY x) / all_new) AS cumulative_gap
    FROM counts
    WINDOW whole AS (PARTITION BY feature, year_month)
)
SELECT
    feature,
    year_month,
    sum(train)::BIGINT AS n_train,
    sum(new)::BIGINT AS n_new,
    if(count(level) > 0, sum(gap) / 2, max(cumulative_gap)) AS drift
FROM gaps
GROUP BY ALL
