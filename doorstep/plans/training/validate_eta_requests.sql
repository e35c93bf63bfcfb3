WITH plausible AS (
    FROM delivery_times
    WHERE delivery_time_min > 0 AND delivery_time_min <= 300
        AND distance_km > 0 AND NOT isnan(distance_km)
),
checked AS (
    SELECT request_id, [failure FOR failure IN [
        if(distance_km > 0 AND NOT isnan(distance_km), NULL, 'distance_km'),
        if(weather NOT IN (SELECT coalesce(weather, 'Unknown') FROM plausible),
            'weather', NULL),
        if(traffic_level NOT IN (SELECT coalesce(traffic_level, 'Unknown') FROM plausible),
            'traffic_level', NULL),
        if(time_of_day NOT IN (SELECT coalesce(time_of_day, 'Unknown') FROM plausible),
            'time_of_day', NULL),
        if(vehicle_type NOT IN (SELECT coalesce(vehicle_type, 'Unknown') FROM plausible),
            'vehicle_type', NULL),
        if(preparation_time_min < 0, 'preparation_time_min', NULL),
        if(courier_experience_yrs < 0, 'courier_experience_yrs', NULL)
    ] IF failure IS NOT NULL] AS failed_columns
    FROM eta_requests
)
SELECT request_id, len(failed_columns) = 0 AS is_valid, failed_columns
FROM checked
