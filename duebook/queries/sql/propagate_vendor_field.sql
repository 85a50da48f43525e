SELECT o.id AS order_id, o.partner_id, if(p.id IS NULL, '', p.custom_1) AS custom_1,
       if(p.id IS NULL, '', p.custom_1) IS DISTINCT FROM o.custom_1 AS changed
FROM purchase_orders o
LEFT JOIN partners p ON p.id = o.partner_id
