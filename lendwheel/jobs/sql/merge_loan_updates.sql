SELECT * EXCLUDE (update_id, sent_at), update_id
FROM loan_updates
QUALIFY row_number() OVER (PARTITION BY loan_id
                           ORDER BY report_date DESC, sent_at DESC, update_id DESC) = 1
UNION ALL
SELECT *, NULL, NULL FROM loan_performance ANTI JOIN loan_updates USING (loan_id)
