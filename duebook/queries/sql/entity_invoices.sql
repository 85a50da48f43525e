-- Each received invoice once for every legal entity that it was sent to.
SELECT DISTINCT m.legal_entity_id, i.*
FROM messages m
JOIN invoices i ON i.id = m.attached_invoice_id
WHERE m.legal_entity_id IS NOT NULL AND i.access_point_received_date IS NOT NULL
