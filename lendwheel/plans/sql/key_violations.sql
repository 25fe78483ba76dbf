SELECT * FROM (
    SELECT 'applications' AS table_name, 'application_id' AS key_column,
           application_id AS key_value,
           count(*) AS row_count, count(DISTINCT a) AS distinct_rows
    FROM applications a GROUP BY application_id
    UNION ALL
    SELECT 'loan_performance', 'loan_id', loan_id, count(*), count(DISTINCT l)
    FROM loan_performance l GROUP BY loan_id
    UNION ALL
    SELECT 'loan_performance', 'application_id', application_id, count(*), count(DISTINCT l)
    FROM loan_performance l GROUP BY application_id
)
WHERE row_count > 1 OR key_value IS NULL
