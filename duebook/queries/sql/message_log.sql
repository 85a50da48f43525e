SELECT m.legal_entity_id, m.id AS message_id, m.created_date_time, m.message_state,
       r.sender_party_name, i.document_type, i.invoice_number, m.rejected_reason,
       r.extracted_fields, d.delivered, d.deliverydate, d.pushed_to_erp, d.tries, d.erp_tries,
       m.sender_value, m.receiver_value, i.invoice_external_id, i.access_point_received_date,
       i.amount_without_tax, i.tax_amount, i.total_invoice_amount, i.currency_code,
       i.approved_status, i.paid_status, i.erp_date_approved, i.erp_date_paid, m.document_id
FROM @addressed_messages m
LEFT JOIN @receipts r ON r.message_id = m.id
LEFT JOIN deliveries d ON d.document_id = m.id
LEFT JOIN invoices i ON i.id = m.attached_invoice_id
WHERE m.in_utc_year AND (i.document_type IS NULL OR i.document_type IN ('Invoice', 'CreditNote'))
