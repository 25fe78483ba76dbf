SELECT loan_id, status, days_past_due, remaining_balance, credit_tier, credit_score, loan_amount,
       round(ltv_ratio::TEXT::DECIMAL(38, 20), 3)::DOUBLE AS ltv,
       round(dti_ratio::TEXT::DECIMAL(38, 20), 3)::DOUBLE AS dti, state
FROM ${funded_loans}
WHERE days_past_due >= 30 OR status = 'Default'
ORDER BY days_past_due DESC NULLS LAST, loan_id
