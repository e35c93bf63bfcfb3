"""Reports on areas, couriers, customers and road conditions."""
