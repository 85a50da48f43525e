SELECT file_id, 'Failed to process input JSON' AS error, failure AS exception, body AS original_data
FROM @checked_invoices
WHERE failure IS NOT NULL
