SELECT feed_id, batch_no, count(*) AS files, sum(size_bytes)::BIGINT AS size_bytes,
       coalesce(sum(held), 0)::BIGINT AS row_count, max(written_at) AS finished_at,
       epoch_us(finished_at) - epoch_us(min(began_at)) AS duration_us,
       epoch_us(finished_at)
           - epoch_us(lag(finished_at) OVER (PARTITION BY feed_id ORDER BY batch_no))
           AS since_previous_us
FROM lake_files
LEFT JOIN (SELECT file_id, count(*) AS held, min(last_processed_at) AS began_at
           FROM lake_rows GROUP BY file_id) USING (file_id)
WHERE is_committed AND batch_no IS NOT NULL
GROUP BY feed_id, batch_no
