-- One row per unpaid move, late day and rate in force: the long way, to check the overlap sums.
WITH unpaid AS (
    SELECT *, received_at + to_days(if(source = 'ocr', 20, 5)) AS due_at
    FROM @ledger_invoice_log
    WHERE state = 'posted' AND payment_state <> 'paid'
),
late_days AS (
    SELECT *, unnest(generate_series(
        due_at::DATE + 1, coalesce(external_payment_date, DATE '2025-07-10'), INTERVAL 1 DAY
    ))::DATE AS late_day
    FROM unpaid
)
SELECT d.*, d.amount_total::DECIMAL(26, 2) * r.daily_rate AS accrued
FROM late_days d
JOIN lookups r ON r.kind = 'rate' AND d.late_day BETWEEN r.start_date AND r.end_date
