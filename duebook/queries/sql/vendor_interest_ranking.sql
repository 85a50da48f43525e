WITH per_vendor AS (
    SELECT i.company_id, coalesce(i.currency, 'unknown') AS currency, m.partner_id, i.vendor_name,
           count(*) AS invoice_count, sum(i.interest)::DECIMAL(28, 2) AS interest,
           max(i.delay_days) AS max_delay_days
    FROM @late_payment_daily_interest i
    JOIN ledger_moves m ON m.id = i.move_id
    WHERE i.interest IS NOT NULL
    GROUP BY ALL
)
SELECT company_id, currency,
       row_number() OVER (PARTITION BY company_id, currency ORDER BY interest DESC, partner_id)::INT
           AS "position",
       partner_id, vendor_name, invoice_count, interest, max_delay_days
FROM per_vendor
QUALIFY "position" <= 10
