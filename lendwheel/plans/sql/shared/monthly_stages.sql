-- Each loan's delinquency stage in every month that it was reported.
SELECT loan_id, date_trunc('month', report_date) AS month, remaining_balance,
       CASE WHEN status = 'Default' THEN 'DEFAULT' WHEN status = 'Paid Off' THEN 'PAID_OFF'
            WHEN days_past_due >= 90 THEN 'LATE_90' WHEN days_past_due >= 60 THEN 'LATE_60'
            WHEN days_past_due >= 30 THEN 'LATE_30' WHEN days_past_due < 30 THEN 'UNDER_30'
            ELSE 'UNKNOWN' END AS stage
FROM loan_updates
QUALIFY row_number() OVER (PARTITION BY loan_id, month
                           ORDER BY report_date DESC, sent_at DESC, update_id DESC) = 1
