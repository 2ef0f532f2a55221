WITH ranges AS (
    SELECT * FROM lake_files
    WHERE is_committed AND partition_no IS NOT NULL AND from_offset < until_offset
), pieces AS (
    SELECT *, lead(low) OVER (PARTITION BY feed_id, partition_no ORDER BY low) AS high
    FROM (SELECT feed_id, partition_no, from_offset AS low FROM ranges
          UNION
          SELECT feed_id, partition_no, until_offset FROM ranges)
    QUALIFY high IS NOT NULL
), covered AS (
    SELECT *, (SELECT least(count(*), 2) FROM ranges r
               WHERE r.feed_id = p.feed_id AND r.partition_no = p.partition_no
                 AND from_offset <= low AND low < until_offset) AS depth
    FROM pieces p
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id, partition_no ORDER BY low)
              - row_number() OVER (PARTITION BY feed_id, partition_no, depth ORDER BY low) AS stretch
    FROM covered
)
SELECT feed_id, partition_no, min(low) AS from_offset, max(high) AS until_offset,
       if(depth = 0, 'skipped', 'repeated') AS finding
FROM stretches
WHERE depth <> 1
GROUP BY feed_id, partition_no, depth, stretch
