SELECT legal_entity_id, count(*) AS rejected_count
FROM @message_log
WHERE message_state = 'REJECTED'
GROUP BY ALL
