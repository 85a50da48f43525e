SELECT legal_entity_id, bucket, count(*) AS invoice_count
FROM @late_payment_flat_penalty
GROUP BY ALL
