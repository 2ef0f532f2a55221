SELECT * EXCLUDE (file_id),
       if(ticket_id IS NULL, 1, count(*) OVER (PARTITION BY ticket_id)) AS copies
FROM lake_rows
QUALIFY ticket_id IS NULL
     OR row_number() OVER (PARTITION BY ticket_id ORDER BY last_processed_at, row_id) = 1
