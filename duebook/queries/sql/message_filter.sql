SELECT id AS message_id, legal_entity_id, sender_abn, type_, event_local
FROM @addressed_messages
WHERE in_local_year AND (type_ IS NULL OR type_ = 'Invoice')
  AND sender_abn IN (SELECT sanitized_vat FROM partners WHERE active)
