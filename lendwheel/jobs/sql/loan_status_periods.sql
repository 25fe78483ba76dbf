WITH runs AS (
    SELECT *, lead(report_date) OVER history AS next_report,
           row_number() OVER history
           - row_number() OVER (PARTITION BY loan_id, status ORDER BY report_date) AS run
    FROM ${counted_reports}
    WINDOW history AS (PARTITION BY loan_id ORDER BY report_date)
)
SELECT loan_id, min(report_date) AS valid_from, last(next_report ORDER BY report_date) AS valid_to,
       status, count(*) AS reports, max(days_past_due) AS max_days_past_due
FROM runs
GROUP BY loan_id, status, run
