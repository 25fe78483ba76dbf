WITH approved AS (
    SELECT ltv_ratio::DECIMAL(28, 14) AS ratio FROM applications WHERE decision = 'Approved'
)
SELECT loan_id, credit_tier, credit_score,
       round(ltv_ratio::TEXT::DECIMAL(38, 20), 3)::DOUBLE AS ltv,
       round(loan_amount::DECIMAL(30, 8), 2)::DOUBLE AS loan_amount, status
FROM ${funded_loans}
WHERE ltv_ratio::DECIMAL(28, 14) * (SELECT count(ratio) FROM approved)
      > (SELECT sum(ratio) FROM approved)
ORDER BY ltv_ratio DESC, loan_id
