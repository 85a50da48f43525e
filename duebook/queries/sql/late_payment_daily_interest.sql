SELECT company_id, move_id, ref, vendor_name, vendor_abn, source, po_number, invoice_date,
       received_at, due_at, external_payment_date, count(*) AS delay_days,
       round(sum(accrued), 2)::DECIMAL(18, 2) AS interest, amount_total, currency,
       'unpaid' AS payment_state, erp_state, processed_at
FROM @rated_late_days
GROUP BY ALL
