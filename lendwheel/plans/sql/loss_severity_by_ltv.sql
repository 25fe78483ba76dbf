WITH losses AS (
    SELECT balance,
           (SELECT max(ltv_ratio) FROM applications a WHERE a.application_id = p.application_id) AS ltv,
           least(balance, greatest(0, (SELECT sum(amount) FROM (SELECT DISTINCT * FROM loan_recoveries) r
                                       WHERE r.loan_id = p.loan_id))) AS got
    FROM ${loan_positions} p
    WHERE defaulted AND balance > 0
)
SELECT CASE WHEN ltv < 0.8 THEN 'Under 80%' WHEN ltv < 0.9 THEN '80-89%' WHEN ltv < 1.0 THEN '90-99%'
            WHEN ltv < 1.1 THEN '100-109%' WHEN ltv >= 1.1 THEN '110%+' END AS ltv_bucket,
       count(*) AS defaults, sum(balance) AS defaulted_balance, sum(got) AS recovered,
       100 * (1 - sum(got) / sum(balance)) AS severity_pct,
       median(100 * (1 - got / balance)) AS median_severity_pct
FROM losses
GROUP BY ltv_bucket
