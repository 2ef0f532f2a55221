-- Each send attempt once.
SELECT DISTINCT * FROM deliveries
