WITH sent AS (
    SELECT m.document_id, count(*) AS messages,
           abs(first(i.total_invoice_amount ORDER BY m.id)) AS invoice_total
    FROM messages m
    LEFT JOIN invoices i ON i.id = m.attached_invoice_id
    WHERE m.message_state = 'ACCEPTED'
      AND m.id IN (SELECT document_id FROM deliveries WHERE pushed_to_erp)
    GROUP BY ALL
),
posted AS (
    SELECT voucher_document_id AS document_id, count(*) AS moves,
           sum(amount_total)::DECIMAL(28, 2) AS ledger_total
    FROM ledger_moves
    WHERE invoice_type_e_invoice = 'e-invoice' AND state IS DISTINCT FROM 'cancel'
    GROUP BY ALL
)
SELECT document_id, coalesce(messages, 0) AS message_count, coalesce(moves, 0) AS move_count,
       invoice_total, ledger_total,
       CASE WHEN move_count = 0 THEN 'not_in_ledger'
            WHEN message_count = 0 THEN 'no_message'
            WHEN move_count > 1 THEN 'posted_repeatedly'
            WHEN invoice_total IS NULL OR ledger_total IS NULL THEN 'amount_unknown'
            WHEN invoice_total <> ledger_total THEN 'amount_differs'
            ELSE 'matched' END AS status
FROM sent FULL JOIN posted USING (document_id)
WHERE document_id IS NOT NULL
