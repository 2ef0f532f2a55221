SELECT feed_id, count(entry_id) AS confirmed, count(entry_id) AS stored, 0::BIGINT AS lag,
       if(count(entry_id) > 0, 'SYNCED', 'WAITING') AS status,
       count(*) FILTER (type IN ('Panne Matérielle', 'Problème Technique')) AS technique,
       count(*) FILTER (type = 'Connexion') AS reseau,
       count(*) FILTER (type = 'Facturation') AS compta,
       stored - technique - reseau - compta AS clientele
FROM feeds
LEFT JOIN outbox_entries USING (feed_id)
GROUP BY feed_id
