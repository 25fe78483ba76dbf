WITH stored AS (
    SELECT 'applications' AS source, application_date AS text, loan_amount AS amount
    FROM applications
    UNION ALL
    SELECT 'loan_performance', funded_date, remaining_balance FROM loan_performance
), dated AS (
    SELECT *, CASE WHEN length(text) = 10 AND try_cast(text AS DATE)::VARCHAR = text
                   THEN try_cast(text AS DATE) END AS day
    FROM stored
)
SELECT table_name, count(source) AS row_count, count(source) - count(text) AS missing_dates,
       count(text) - count(day) AS bad_dates, min(day) AS first_date, max(day) AS last_date,
       fsum(amount) AS total_amount
FROM (VALUES ('applications'), ('loan_performance')) AS names(table_name)
LEFT JOIN dated ON source = table_name
GROUP BY table_name
