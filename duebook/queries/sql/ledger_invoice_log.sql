SELECT m.company_id, m.id AS move_id, m.voucher_document_id, m.invoice_type_e_invoice AS source,
       m.ref, m.invoice_date, v.payment_date AS due_date, p.name AS vendor_name,
       p.vat AS vendor_abn, m.amount_total, c.name AS currency, o.name AS po_number,
       u.name AS owner_name,
       CASE WHEN m.move_type IN ('in_invoice', 'out_invoice') THEN 'Invoice'
            WHEN m.move_type IN ('in_refund', 'out_refund') THEN 'CreditNote' END AS document_class,
       m.state, m.payment_state, m.external_payment_date, m.erp_state, m.erp_response,
       v.create_date AS received_at, m.create_date AS processed_at
FROM ledger_moves m
JOIN partners p ON p.id = m.partner_id
LEFT JOIN vouchers v ON v.id = m.voucher_id
LEFT JOIN purchase_orders o ON o.id = v.order_number_id
LEFT JOIN lookups c ON c.kind = 'currency' AND c.id = m.currency_id
LEFT JOIN identities u ON u.kind = 'user' AND u.id = m.invoice_owner
WHERE m.company_id IS NOT NULL AND p.name IS NOT NULL AND document_class IS NOT NULL
  AND m.invoice_date >= '2024-07-01' AND m.invoice_date < '2025-07-01'
  AND m.invoice_type_e_invoice IN ('e-invoice', 'ocr')
