WITH cohorts AS (
    SELECT CASE WHEN length(funded_date) = 10
                     AND try_cast(funded_date AS DATE)::VARCHAR = funded_date
                THEN funded_date[:4] || '-Q' || quarter(try_cast(funded_date AS DATE))
           END AS vintage,
           credit_tier, count(*) AS loans, count(*) FILTER (status = 'Default') AS defaults,
           count(*) FILTER (status = 'Default' OR days_past_due >= 30) AS delinquent,
           coalesce(fsum(loan_amount), 0) AS principal
    FROM ${funded_loans}
    GROUP BY ALL
)
SELECT *, 100 * defaults / loans AS default_rate_pct,
       100 * sum(defaults) OVER tier / sum(loans) OVER tier AS tier_default_rate_pct
FROM cohorts
WINDOW tier AS (PARTITION BY credit_tier)
