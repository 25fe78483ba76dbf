WITH reports AS ${monthly_reports},
observed AS (
    SELECT (SELECT min(credit_tier) FROM applications a WHERE a.application_id = r.application_id)
               AS credit_tier,
           date_diff('month', try_cast(funded_date AS DATE), report_date)::INT AS age_months, status
    FROM reports r
    WHERE try_cast(funded_date AS DATE)::VARCHAR = funded_date
      AND try_cast(funded_date AS DATE) <= report_date
      AND NOT EXISTS (FROM reports e WHERE e.loan_id = r.loan_id AND e.report_date < r.report_date
                                       AND e.status IN ('Default', 'Paid Off'))
),
ages AS (
    SELECT credit_tier, age_months, count(*) AS at_risk,
           count(*) FILTER (status = 'Default') AS defaults,
           count(*) FILTER (status = 'Paid Off') AS payoffs
    FROM observed
    GROUP BY ALL
),
curves AS (
    SELECT *, product(1 - (defaults + payoffs) / at_risk) OVER by_age AS survival,
           coalesce(product(1 - (defaults + payoffs) / at_risk)
                        OVER (by_age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS entering
    FROM ages
    WINDOW by_age AS (PARTITION BY credit_tier ORDER BY age_months)
)
SELECT * EXCLUDE (entering),
       sum(entering * defaults / at_risk) OVER so_far AS cumulative_default,
       sum(entering * payoffs / at_risk) OVER so_far AS cumulative_payoff
FROM curves
WINDOW so_far AS (PARTITION BY credit_tier ORDER BY age_months)
