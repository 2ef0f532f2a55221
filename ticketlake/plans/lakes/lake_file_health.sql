WITH flagged AS (
    SELECT *, NOT is_committed
              AND written_at < max(written_at) FILTER (is_committed) OVER (PARTITION BY feed_id)
                  AS is_orphan
    FROM lake_files
)
SELECT feed_id, count(*) FILTER (is_committed) AS committed_files,
       sum(if(is_committed, size_bytes, 0))::BIGINT AS committed_bytes,
       avg(size_bytes) FILTER (is_committed) AS mean_file_bytes,
       count(*) FILTER (is_committed AND NOT is_readable) AS damaged_files,
       count(*) FILTER (is_orphan) AS orphan_files,
       sum(if(is_orphan, size_bytes, 0))::BIGINT AS orphan_bytes,
       count(*) - committed_files - orphan_files AS open_files
FROM flagged
GROUP BY feed_id
