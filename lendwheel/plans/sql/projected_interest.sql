SELECT credit_tier, count(*) AS loans,
       round(sum(interest::DECIMAL(30, 8)), 2)::DOUBLE AS projected_interest_income,
       round(avg(interest_rate)::DECIMAL(38, 10), 2)::DOUBLE AS avg_rate_pct
FROM (SELECT *, monthly_payment * term_months - loan_amount AS interest FROM ${funded_loans})
GROUP BY credit_tier
ORDER BY avg(credit_score) DESC NULLS LAST, credit_tier NULLS FIRST
