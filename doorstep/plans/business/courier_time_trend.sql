WITH courier_months AS (
    SELECT
        delivery_person_id,
        strftime(order_placed_at, '%Y%m')::BIGINT AS year_month,
        round(avg(delivery_time_min)::DECIMAL(38, 10), 2)::DOUBLE AS avg_time
    FROM deliveries
    GROUP BY ALL
),
histories AS (
    SELECT
        delivery_person_id,
        max(year_month) AS year_month,
        list(avg_time ORDER BY year_month DESC NULLS LAST) AS means
    FROM courier_months
    GROUP BY ALL
)
SELECT
    delivery_person_id,
    name,
    year_month,
    means[1] AS avg_time,
    means[2] AS last_month_avg_time,
    if(
        means[2] = 0,
        if(means[1] = 0, 0, means[1] * 'Infinity'::DOUBLE),
        round((100 * (means[1] - means[2]) / means[2])::DECIMAL(38, 10), 2)::DOUBLE
    ) AS diff_avg_time,
    1::BIGINT AS rank,
    CASE sign(diff_avg_time)
        WHEN 1 THEN 'Increasing'
        WHEN -1 THEN 'Decreasing'
        WHEN 0 THEN 'Same'
        ELSE 'Insufficient history'
    END AS delivery_trend
FROM histories
JOIN delivery_persons USING (delivery_person_id)
