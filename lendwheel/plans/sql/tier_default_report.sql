SELECT tier AS credit_tier, tier_order, funded_loans, defaults,
       round_even((10000 * defaults / funded_loans)::DECIMAL(38, 8), 0) / 100 AS default_rate_pct
FROM ${tiers} LEFT JOIN ${default_by_tier} ON tier = credit_tier
ORDER BY tier_order
