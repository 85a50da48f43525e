SELECT voucher_id, manager_id, email_to,
       CASE WHEN manager_id IS NULL THEN 'Owner has no manager – e-mail skipped'
            WHEN email_to IS NULL THEN 'Manager has no work_email or partner e-mail – skipped'
            ELSE 'Email sent to manager' END AS custom_10
FROM @escalation_candidates
JOIN @manager_recipients USING (voucher_id)
