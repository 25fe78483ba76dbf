SELECT grouping(credit_tier, state, term_months)::INT AS level, credit_tier, state, term_months,
       count(*) AS loans, count(*) FILTER (status = 'Default') AS defaults,
       coalesce(fsum(remaining_balance), 0) AS exposure,
       coalesce(fsum(remaining_balance) FILTER (days_past_due >= 30 OR status = 'Default'), 0)
           AS delinquent_exposure
FROM ${funded_loans}
GROUP BY CUBE (credit_tier, state, term_months)
HAVING count(*) > 0
