SELECT company_id, tag, count(DISTINCT partner_id) AS vendor_count
FROM @tagged_vendor_detail
WHERE name IS NOT NULL
GROUP BY ALL
