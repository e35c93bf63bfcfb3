SELECT DISTINCT ON (delivery_id) *
FROM deliveries
ORDER BY delivery_id, recorded_at DESC
