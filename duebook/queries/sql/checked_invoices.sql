-- Each invoice document, parsed, with its customer's country and the first check that it fails.
WITH steps AS (
    SELECT file_id, body, if(json_valid(body), body, NULL)::JSON AS doc,
           json_extract(doc, '$.voucher_id_ocr_data_scan_response') AS scan,
           json_extract(scan, '$.Invoice') AS invoice,
           json_extract(invoice, '$.AccountingCustomerParty') AS customer,
           json_extract(customer, '$.Party') AS party,
           json_extract(party, '$.PostalAddress') AS address,
           json_extract(address, '$.Country') AS place,
           json_extract(doc, '$.line_items[*]') AS items
    FROM landed_files
    WHERE feed = 'invoice'
)
SELECT file_id, body, doc, invoice, items,
       if(json_exists(place, '$.IdentificationCode'), place ->> 'IdentificationCode', 'AU')
           AS country,
       CASE WHEN doc IS NULL THEN 'invalid_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_an_object'
            WHEN list_bool_or([
                json_type(s) <> 'OBJECT' FOR s IN [scan, invoice, customer, party, address, place]
            ]) THEN 'bad_country_path'
            WHEN json_type(doc, '$.line_items') <> 'ARRAY'
                OR list_bool_or([json_type(item) <> 'OBJECT' FOR item IN items])
                THEN 'bad_line_items'
       END AS failure
FROM steps
