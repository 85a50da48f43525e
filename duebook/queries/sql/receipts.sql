-- One row per entry of a message's receipt log.
SELECT id AS message_id, unnest(receipts, recursive := true) FROM messages
