SELECT legal_entity_id, count(*) AS delivery_failed_count
FROM @message_log
WHERE NOT delivered
GROUP BY ALL
