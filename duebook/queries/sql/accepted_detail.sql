SELECT legal_entity_id, message_id, created_date_time, sender_value, receiver_value, message_state,
       sender_party_name, document_type, delivered, deliverydate, pushed_to_erp, tries, erp_tries,
       invoice_number, invoice_external_id, access_point_received_date, amount_without_tax,
       tax_amount, total_invoice_amount, currency_code, approved_status, paid_status,
       erp_date_approved, erp_date_paid, document_id
FROM @message_log
WHERE message_state = 'ACCEPTED'
