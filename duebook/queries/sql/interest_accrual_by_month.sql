SELECT company_id, coalesce(currency, 'unknown') AS currency,
       date_trunc('month', late_day)::DATE AS month, count(DISTINCT move_id) AS invoice_count,
       count(*) AS delay_days, round(sum(accrued), 2)::DECIMAL(28, 2) AS interest
FROM @rated_late_days
GROUP BY ALL
