SELECT move_id, company_id, vendor_name, invoice_date, source, document_class
FROM @ledger_invoice_log
WHERE vendor_name IN (SELECT name FROM partners WHERE active)
