SELECT id_message_del AS delivery_id, id AS attempt_id, response
FROM delivery_attempts
WHERE id_message_del IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_message_del ORDER BY id DESC) = 1
