SELECT m.legal_entity_id, m.id AS message_id, d.id AS delivery_id, m.created_local,
       r.sender_party_name, i.invoice_number, a.response, d.delivered, i.document_type,
       d.deliverydate AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/ACT' AS delivery_local,
       d.pushed_to_erp, d.tries, d.erp_tries, m.sender_value, m.receiver_value,
       d.updated_date_time AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/ACT' AS last_attempt_local,
       d.processed
FROM @addressed_messages m
JOIN deliveries d ON d.document_id = m.id
LEFT JOIN @receipts r ON r.message_id = m.id
LEFT JOIN invoices i ON i.id = m.attached_invoice_id
LEFT JOIN @latest_per_key a ON a.delivery_id = d.id
WHERE NOT d.delivered AND m.in_local_year
  AND (i.document_type IS NULL OR i.document_type IN ('Invoice', 'CreditNote'))
