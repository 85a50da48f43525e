WITH headers AS (
    SELECT file_id, failure, country,
           json_extract(invoice, '$.TaxTotal') AS total,
           coalesce(json_extract(total, '$.TaxSubtotal[0]'), json_extract(total, '$.TaxSubtotal'))
               AS subtotal,
           json_extract(subtotal, '$.TaxCategory') AS category,
           (try_cast(doc ->> 'voucher_id_new_subtotal' AS DECIMAL(28, 6)) * 1000000)::HUGEINT
               AS net,
           (try_cast(doc ->> 'voucher_id_new_tax' AS DECIMAL(28, 6)) * 1000000)::HUGEINT
               AS tax,
           coalesce(CASE
               WHEN list_bool_or([json_type(s) <> 'OBJECT' FOR s IN [total, subtotal, category]])
               THEN if(net > 0, sign(tax) * ((200 * abs(tax) + net) // (2 * net)), 0)
               ELSE round(try_cast(category ->> 'Percent' AS DECIMAL(38, 18)))::HUGEINT
           END, 0)::VARCHAR AS whole
    FROM @checked_invoices
)
SELECT file_id, if(failure IS NULL, 'ok', 'error') AS status,
       if(failure IS NULL, country, NULL) AS header_country_code,
       if(failure IS NULL, whole, NULL) AS header_tax_percent,
       if(failure IS NULL, coalesce(code, 'UNKNOWN'), NULL) AS header_tax_code
FROM headers
LEFT JOIN @tax_codes codes(country, whole, code) USING (country, whole)
