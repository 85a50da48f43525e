SELECT panel, company_id, sum(figure)::BIGINT AS figure
FROM (
    SELECT 'message_log', legal_entity_id, 1 FROM @message_log
    UNION ALL SELECT 'accepted_detail', legal_entity_id, 1 FROM @accepted_detail
    UNION ALL SELECT 'rejected_detail', legal_entity_id, 1 FROM @rejected_detail
    UNION ALL SELECT 'delivery_failed_detail', legal_entity_id, 1 FROM @delivery_failed_detail
    UNION ALL SELECT 'late_payment_flat_penalty', legal_entity_id, 1 FROM @late_payment_flat_penalty
    UNION ALL SELECT 'ledger_invoice_log', company_id, 1 FROM @ledger_invoice_log
    UNION ALL SELECT 'late_payment_daily_interest', company_id, 1 FROM @late_payment_daily_interest
    UNION ALL SELECT 'tagged_vendor_detail', company_id, 1 FROM @tagged_vendor_detail
    UNION ALL SELECT 'accepted_count', * FROM @accepted_count
    UNION ALL SELECT 'rejected_count', * FROM @rejected_count
    UNION ALL SELECT 'delivery_failed_count', * FROM @delivery_failed_count
    UNION ALL SELECT 'payment_aging', legal_entity_id, invoice_count FROM @payment_aging
    UNION ALL SELECT 'tagged_vendor_count', company_id, vendor_count FROM @tagged_vendor_count
) panels(panel, company_id, figure)
GROUP BY ALL
