WITH figures AS (
    SELECT credit_tier AS tier, count(*) AS total, sum(yes)::BIGINT AS approved,
           round_even((10000 * avg(yes))::DECIMAL(38, 8), 0) / 100 AS approval_pct,
           round_even((100 * avg(credit_score))::DECIMAL(38, 8), 0) / 100 AS avg_score,
           round_even((100 * avg(interest_rate))::DECIMAL(38, 8), 0) / 100 AS avg_rate
    FROM ${marked_applications}
    GROUP BY ALL
)
SELECT tier AS credit_tier, tier_order, figures.* EXCLUDE (tier)
FROM ${tiers} LEFT JOIN figures USING (tier)
ORDER BY tier_order
