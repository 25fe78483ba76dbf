SELECT request_id, credit_score, annual_income AS income, existing_monthly_debt AS existing_debt,
       vehicle_value, amount AS loan_requested, vehicle_year, term,
       coalesce(credit_tier, 'N/A') AS tier, decision, rate, ltv, back_end_dti AS dti,
       monthly_payment, approved_amount
FROM ${decisions}
