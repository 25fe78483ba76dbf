WITH reports AS (
    SELECT *, coalesce(days_past_due >= 30 OR status = 'Default', false) AS delinquent
    FROM ${counted_reports}
), runs AS (
    SELECT *, count(*) FILTER (NOT delinquent) OVER newest_first AS sound_since,
           row_number() OVER newest_first AS age
    FROM reports
    WINDOW newest_first AS (PARTITION BY loan_id ORDER BY report_date DESC)
)
SELECT loan_id, report_date, status, days_past_due, remaining_balance,
       min(report_date) OVER (PARTITION BY loan_id) AS delinquent_since,
       (SELECT min(credit_score) FROM applications a WHERE a.application_id = runs.application_id)
           AS credit_score
FROM runs
WHERE sound_since = 0
QUALIFY age = 1
