SELECT application_id, credit_tier, loan_amount, credit_score,
       rank() OVER (tier ORDER BY loan_amount DESC NULLS LAST) AS rank_in_tier,
       round((avg(loan_amount) OVER tier)::DECIMAL(38, 9), 2)::DOUBLE AS tier_avg_loan
FROM applications
WHERE decision = 'Approved'
WINDOW tier AS (PARTITION BY credit_tier)
ORDER BY credit_tier NULLS FIRST, rank_in_tier
