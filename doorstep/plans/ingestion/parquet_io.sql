SELECT *
FROM deliveries
