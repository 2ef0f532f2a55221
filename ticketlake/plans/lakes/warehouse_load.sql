SELECT ticket_id, feed_id, created_at, type, priority, support_team,
       coalesce(client_id + 2_147_483_649, 0) AS client_key, client_id,
       c_custkey IS NOT NULL AS known_client, c_name AS client_name,
       c_mktsegment AS market_segment, n_name AS nation_name
FROM first_tickets
LEFT JOIN customer ON c_custkey = client_id
LEFT JOIN nation ON n_nationkey = c_nationkey
