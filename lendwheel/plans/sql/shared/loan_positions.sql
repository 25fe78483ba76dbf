-- One row per loan id.
SELECT loan_id, min(application_id) AS application_id, max(remaining_balance) AS balance,
       count(*) FILTER (status = 'Default') > 0 AS defaulted,
       count(*) FILTER (status IN ('Default', 'Paid Off')) = 0 AS is_open
FROM loan_performance
GROUP BY loan_id
