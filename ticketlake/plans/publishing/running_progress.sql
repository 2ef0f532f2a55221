SELECT delivery_id, feed_id,
       count(*) OVER in_feed AS feed_sent,
       count(*) FILTER (outcome = 'confirmed') OVER in_feed AS feed_confirmed,
       count(*) OVER overall AS total_sent,
       count(*) FILTER (outcome = 'confirmed') OVER overall AS total_confirmed
FROM sends
WINDOW in_feed AS (PARTITION BY feed_id ORDER BY sent_at, delivery_id),
       overall AS (ORDER BY sent_at, delivery_id)
