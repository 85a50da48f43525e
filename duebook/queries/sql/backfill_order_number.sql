SELECT id AS voucher_id, if(changed, reference, order_number) AS order_number,
       if(changed, 'contract', type_of_match) AS type_of_match, changed
FROM (
    SELECT *, coalesce(order_number, '') = '' AND coalesce(reference, '') <> '' AS changed
    FROM vouchers
)
