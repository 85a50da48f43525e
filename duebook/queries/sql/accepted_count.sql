SELECT m.legal_entity_id, count(*) AS accepted_count
FROM @addressed_messages m
LEFT JOIN @receipts r ON r.message_id = m.id
LEFT JOIN invoices i ON i.id = m.attached_invoice_id
WHERE m.message_state = 'ACCEPTED' AND m.in_utc_year
  AND (i.document_type IS NULL OR i.document_type IN ('Invoice', 'CreditNote'))
GROUP BY ALL
