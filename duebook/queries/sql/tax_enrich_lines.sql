WITH items AS (
    SELECT file_id, country, unnest(items) AS item, generate_subscripts(items, 1)::INT AS line_no
    FROM @checked_invoices
    WHERE failure IS NULL
),
percents AS (
    SELECT *, coalesce(round(try_cast(item ->> 'tax_percent' AS DECIMAL(38, 18))), 0)::VARCHAR
                  AS whole
    FROM items
)
SELECT file_id, line_no, item ->> 'name' AS name,
       try_cast(item ->> 'quantity' AS DECIMAL(18, 2)) AS quantity,
       try_cast(item ->> 'price_subtotal' AS DECIMAL(18, 2)) AS price_subtotal,
       whole AS line_tax_percent, coalesce(code, 'UNKNOWN') AS line_tax_code
FROM percents
LEFT JOIN @tax_codes codes(country, whole, code) USING (country, whole)
