SELECT 'applications' AS table_name, count(*) AS row_count FROM applications
UNION ALL
SELECT 'loan_performance', count(*) FROM loan_performance
