SELECT *
FROM delivery_times
WHERE delivery_time_min > 0 AND delivery_time_min <= 300
    AND distance_km > 0 AND NOT isnan(distance_km)
