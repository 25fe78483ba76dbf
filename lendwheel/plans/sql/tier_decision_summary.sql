WITH figures AS (
    SELECT tier, count(*) AS applications, count(*) FILTER (decision LIKE '%APPROVE') AS approvals,
           round_even((1000 * approvals / count(*))::DECIMAL(38, 8), 0) / 10 AS approval_rate,
           round_even((10000 * avg(rate))::DECIMAL(38, 8), 0) / 100 AS avg_rate,
           round_even((10000 * avg(dti))::DECIMAL(38, 8), 0) / 100 AS avg_dti,
           round_even((10000 * avg(ltv))::DECIMAL(38, 8), 0) / 100 AS avg_ltv
    FROM ${decision_facts}
    GROUP BY tier
)
SELECT tier, tier_order, figures.* EXCLUDE (tier)
FROM ${tiers} LEFT JOIN figures USING (tier)
ORDER BY tier_order
