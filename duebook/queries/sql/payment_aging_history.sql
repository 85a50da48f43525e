SELECT legal_entity_id, as_of::DATE AS as_of, coalesce(currency_code, 'unknown') AS currency_code,
       CASE WHEN payment_due_date < as_of::DATE - 5 THEN 'Overdue > 5 days'
            WHEN payment_due_date < as_of::DATE THEN 'Overdue'
            ELSE 'Upcoming' END AS bucket,
       count(*) AS invoice_count, sum(total_invoice_amount)::DECIMAL(28, 2) AS open_amount
FROM @entity_invoices
JOIN generate_series(DATE '2024-08-01', DATE '2025-07-01', INTERVAL 1 MONTH) months(as_of)
  ON access_point_received_date < as_of AND (erp_date_paid IS NULL OR erp_date_paid >= as_of)
WHERE payment_due_date IS NOT NULL
GROUP BY ALL
