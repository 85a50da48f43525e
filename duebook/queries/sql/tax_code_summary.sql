SELECT coalesce(doc ->> 'source_component_short_name', 'unknown') AS company,
       coalesce(left(doc ->> 'invoice_date', 7), 'unknown') AS month,
       line_tax_code, count(DISTINCT file_id) AS document_count, count(*) AS line_count,
       coalesce(sum(price_subtotal * if((doc ->> 'move_type') = 'in_refund', -1, 1)), 0)
           ::DECIMAL(28, 2) AS net_amount,
       count(*) FILTER (line_tax_code <> header_tax_code) AS differing_lines
FROM @tax_enrich_lines
JOIN @tax_enrich_header USING (file_id)
JOIN @checked_invoices USING (file_id)
WHERE file_id IN (SELECT min(file_id) FROM landed_files WHERE feed = 'invoice' GROUP BY body)
GROUP BY ALL
