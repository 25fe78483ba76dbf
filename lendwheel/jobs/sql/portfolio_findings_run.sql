SELECT count(*) AS total_applications, 100 * avg(yes) AS approval_rate_pct,
       (SELECT count(*) FROM loan_performance) AS funded_loans,
       (SELECT 100 * avg(if(status = 'Default', 1, 0)) FROM loan_performance) AS default_rate_pct,
       100 * avg(yes) FILTER (credit_tier = 'Super Prime') AS super_prime_approval_pct,
       100 * avg(yes) FILTER (credit_tier = 'Deep Subprime') AS deep_subprime_approval_pct,
       (SELECT t.credit_tier FROM ${tier_default_report} t WHERE t.funded_loans > 0
        ORDER BY t.defaults / t.funded_loans DESC, t.tier_order LIMIT 1) AS highest_default_tier,
       (SELECT coalesce(fsum(remaining_balance), 0) FROM loan_performance WHERE status = 'Current')
           AS current_exposure
FROM ${marked_applications}
