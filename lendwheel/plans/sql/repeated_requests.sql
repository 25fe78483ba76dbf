SELECT min(request_id) AS request_id, applicant_name, loan_amount_requested,
       count(*) AS submissions, min(submitted_at) AS first_submitted_at,
       max(submitted_at) AS last_submitted_at
FROM credit_requests
GROUP BY applicant_name, credit_score, annual_income, existing_monthly_debt, loan_amount_requested,
         vehicle_value, vehicle_year, term_months, months_at_job, previous_repo, savings_balance,
         income_type, co_applicant_score
HAVING count(*) > 1
