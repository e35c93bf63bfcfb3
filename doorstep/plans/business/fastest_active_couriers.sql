WITH experienced AS (
    SELECT delivery_person_id, round(avg(delivery_time_min)::DECIMAL(38, 10), 2)::DOUBLE AS avg_time
    FROM deliveries
    GROUP BY ALL
    HAVING count(*) >= 50
)
SELECT delivery_person_id, name AS name_dvr, avg_time
FROM experienced
JOIN delivery_persons USING (delivery_person_id)
WHERE is_active
ORDER BY avg_time NULLS LAST, delivery_person_id
LIMIT 10
