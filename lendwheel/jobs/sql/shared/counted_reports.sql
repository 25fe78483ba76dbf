-- The update that stands for each loan and report date.
SELECT * FROM loan_updates
QUALIFY row_number() OVER (PARTITION BY loan_id, report_date
                           ORDER BY sent_at DESC, update_id DESC) = 1
