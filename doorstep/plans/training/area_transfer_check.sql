WITH trips AS (
    SELECT
        customer_area,
        delivery_time_min AS y,
        delivery_distance_km AS x,
        x / avg(x) OVER (PARTITION BY customer_area) AS relative_x
    FROM deliveries
    WHERE y > 0 AND y <= 300 AND x > 0 AND customer_area IS NOT NULL
),
lines AS (
    SELECT
        areas.customer_area,
        nullif(regr_slope(y, x), 'NaN') AS slope,
        regr_intercept(y, x) AS intercept,
        nullif(regr_slope(y, relative_x), 'NaN') AS relative_slope,
        regr_intercept(y, relative_x) AS relative_intercept,
        sqrt(var_pop(y) - slope * covar_pop(y, x)) AS rmse_elsewhere
    FROM (SELECT DISTINCT customer_area FROM trips) AS areas
    JOIN trips ON trips.customer_area != areas.customer_area
    GROUP BY ALL
)
SELECT
    customer_area,
    count(*) AS n,
    rmse_elsewhere,
    sqrt(avg((y - intercept - slope * x) ^ 2)) AS rmse_here,
    sqrt(avg((y - relative_intercept - relative_slope * relative_x) ^ 2)) AS rmse_here_relative
FROM trips
LEFT JOIN lines USING (customer_area)
GROUP BY ALL
