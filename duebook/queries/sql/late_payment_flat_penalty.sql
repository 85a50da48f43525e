-- The penalty is worked out in integer cents, because dividing decimals here gives a float.
WITH aged AS (
    SELECT m.legal_entity_id, m.id AS message_id, m.sender_abn, m.created_local, i.*,
           epoch_us(coalesce(i.erp_date_paid, TIMESTAMP '2025-07-10'))
               - epoch_us(i.access_point_received_date) AS micros,
           CASE WHEN micros > 5 * 86400000000 THEN micros // 86400000000 - 5 END AS delay_days,
           (i.total_invoice_amount::DECIMAL(38, 2) * 100)::HUGEINT * delay_days AS cent_days
    FROM @addressed_messages m
    JOIN invoices i ON i.id = m.attached_invoice_id
    WHERE m.in_local_year AND i.paid_status IS NOT NULL AND i.payment_due_date IS NOT NULL
      AND i.access_point_received_date IS NOT NULL
      AND (i.document_type IS NULL OR i.document_type IN ('Invoice', 'CreditNote'))
)
SELECT legal_entity_id, message_id,
       CASE WHEN paid_status <> 'Paid' AND payment_due_date < '2025-07-05' THEN 'Overdue > 5 days'
            WHEN paid_status <> 'Paid' AND payment_due_date < '2025-07-10' THEN 'Overdue'
            ELSE 'Upcoming / Paid' END AS bucket,
       sender_abn, invoice_number, invoice_external_id, delay_days,
       ((sign(cent_days) * ((abs(cent_days) + 1825) // 3650))::DECIMAL(36, 0) * 0.01)
           ::DECIMAL(18, 2) AS penalty,
       access_point_received_date AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/ACT' AS received_local,
       payment_due_date, erp_date_paid, amount_without_tax, total_invoice_amount, currency_code,
       paid_status, created_local
FROM aged
