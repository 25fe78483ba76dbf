-- Each loan's newest update in every month that it was reported.
SELECT *, strftime(report_date, '%Y-%m') AS year_month
FROM loan_updates
QUALIFY row_number() OVER (PARTITION BY loan_id, year_month
                           ORDER BY report_date DESC, sent_at DESC, update_id DESC) = 1
