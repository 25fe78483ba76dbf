SELECT application_id, credit_tier, credit_score,
       round(ltv_ratio::TEXT::DECIMAL(38, 20), 3)::DOUBLE AS ltv,
       round(dti_ratio::TEXT::DECIMAL(38, 20), 3)::DOUBLE AS dti, loan_amount, decision
FROM applications
WHERE ltv_ratio > 1.10 AND dti_ratio > 0.40
ORDER BY ltv_ratio DESC, application_id
