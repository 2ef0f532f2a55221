SELECT row_id, if(created_at IS NULL, 'unknown', creation_date[:10]) AS day_folder, feed_id,
       ticket_id, client_id, creation_date, request, type, priority, last_processed_at
FROM routed_rows
