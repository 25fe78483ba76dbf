SELECT credit_tier, count(*) AS funded_loans, count(*) FILTER (status = 'Default') AS defaults,
       round((100 * defaults / funded_loans)::DECIMAL(38, 10), 1)::DOUBLE AS default_rate_pct,
       round(avg(credit_score)::DECIMAL(38, 10), 0)::DOUBLE AS avg_score,
       round(avg(interest_rate)::DECIMAL(38, 10), 2)::DOUBLE AS avg_rate
FROM ${funded_loans}
GROUP BY credit_tier
ORDER BY avg(credit_score) DESC NULLS LAST, credit_tier NULLS FIRST
