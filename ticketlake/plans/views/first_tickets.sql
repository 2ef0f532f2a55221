-- The first stored row of each ticket id.
SELECT *
FROM routed_rows
WHERE ticket_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY last_processed_at, row_id) = 1
