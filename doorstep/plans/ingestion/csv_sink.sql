SELECT * REPLACE (nullif(name, '') AS name, nullif(region, '') AS region)
FROM delivery_persons
