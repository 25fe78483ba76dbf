SELECT CASE WHEN credit_score IS NULL OR ltv_ratio IS NULL OR dti_ratio IS NULL THEN 'UNKNOWN'
            WHEN credit_score NOT BETWEEN 500 AND 850 THEN 'SCORE'
            WHEN ltv_ratio > max_ltv AND dti_ratio > max_dti THEN 'LTV_AND_DTI'
            WHEN ltv_ratio > max_ltv THEN 'LTV'
            WHEN dti_ratio > max_dti THEN 'DTI'
            ELSE 'WITHIN' END AS policy_result,
       count(*) AS applications, count(*) FILTER (decision = 'Approved') AS approved,
       count(*) FILTER (o.funded) AS funded, count(*) FILTER (o.defaulted) AS defaulted,
       100 * avg(o.defaulted::INT) FILTER (o.funded) AS default_rate_pct,
       coalesce(fsum(loan_amount) FILTER (decision = 'Approved'), 0) AS approved_principal
FROM ${application_outcomes} o
LEFT JOIN ${tiers} ON credit_score BETWEEN lowest AND highest
GROUP BY 1
