SELECT id AS voucher_id, company_id, invoice_owner, next_approver_assigned_date
FROM vouchers
WHERE state IN ('reviewing', 'waiting_for_1st_approval') AND type_of_match = 'contract'
  AND contract_claim_matched IS NOT TRUE AND invoice_owner IS NOT NULL AND custom_10 IS NULL
  AND next_approver_assigned_date <= '2025-07-08'
