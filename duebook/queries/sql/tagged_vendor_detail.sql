SELECT p.company_id, p.id AS partner_id, p.name, p.vat, p.email, p.phone, p.tag,
       CASE WHEN json_valid(c.name)
            THEN list_filter(c.name ->> ['en_US', 'en_AU', 'en_GB', 'en'], lambda n: n NOT NULL)[1]
       END AS country
FROM @partner_labels p
LEFT JOIN lookups c ON c.kind = 'country' AND c.id = p.country_id
WHERE p.company_id IS NOT NULL AND p.sanitized_vat IS NOT NULL
  AND p.tag IN ('ABN Not Active', 'Peppol Registered')
