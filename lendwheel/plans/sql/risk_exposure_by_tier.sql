SELECT credit_tier,
       round(avg(ltv_ratio)::DECIMAL(38, 10), 3)::DOUBLE AS avg_ltv,
       round(max(ltv_ratio)::TEXT::DECIMAL(38, 20), 3)::DOUBLE AS max_ltv,
       round(avg(dti_ratio)::DECIMAL(38, 10), 3)::DOUBLE AS avg_dti,
       round(max(dti_ratio)::TEXT::DECIMAL(38, 20), 3)::DOUBLE AS max_dti,
       count(*) AS approved_loans
FROM ${marked_applications}
WHERE yes = 1
GROUP BY credit_tier
ORDER BY avg(credit_score) DESC NULLS LAST, credit_tier NULLS FIRST
