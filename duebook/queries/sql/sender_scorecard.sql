SELECT CASE WHEN contains(m.sender_value, ':') THEN split_part(m.sender_value, ':', 2)
            ELSE m.sender_value END AS sender_abn,
       count(DISTINCT m.id) AS message_count,
       count(DISTINCT m.document_id) AS document_count,
       count(DISTINCT m.id) FILTER (m.message_state = 'ACCEPTED') AS accepted,
       count(DISTINCT m.id) FILTER (m.message_state = 'REJECTED') AS rejected,
       count(DISTINCT m.id) FILTER (NOT d.delivered) AS undelivered,
       count(DISTINCT a.id) AS attempt_count,
       min(coalesce(m.offset_date_time, m.created_date_time)) AS first_seen,
       max(coalesce(m.offset_date_time, m.created_date_time)) AS last_seen
FROM messages m
LEFT JOIN deliveries d ON d.document_id = m.id
LEFT JOIN delivery_attempts a ON a.id_message_del = d.id
WHERE sender_abn <> ''
GROUP BY ALL
