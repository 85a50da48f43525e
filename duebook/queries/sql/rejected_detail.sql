SELECT m.legal_entity_id, m.id AS message_id, m.created_local, m.sender_value, m.receiver_value,
       r.sender_party_name, m.message_state, m.rejected_reason, d.pushed_to_erp
FROM @addressed_messages m
LEFT JOIN @receipts r ON r.message_id = m.id
LEFT JOIN deliveries d ON d.document_id = m.id
WHERE m.message_state = 'REJECTED' AND m.in_local_year
  AND (m.type_ IS NULL OR m.type_ IN ('Invoice', 'CreditNote'))
