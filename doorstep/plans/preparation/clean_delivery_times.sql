SELECT * REPLACE (
    coalesce(weather, 'Unknown') AS weather,
    coalesce(traffic_level, 'Unknown') AS traffic_level,
    coalesce(time_of_day, 'Unknown') AS time_of_day,
    coalesce(vehicle_type, 'Unknown') AS vehicle_type
)
FROM delivery_times
WHERE delivery_time_min > 0 AND delivery_time_min <= 300
    AND distance_km > 0 AND NOT isnan(distance_km)
