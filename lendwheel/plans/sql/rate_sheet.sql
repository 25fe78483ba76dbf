WITH sheets AS (
    SELECT *, unnest((SELECT list(t) FROM ${tiers} t), recursive := true)
    FROM (SELECT scenario_id, base_rate FROM policy_scenarios UNION ALL SELECT NULL, 0.055)
)
SELECT scenario_id, tier, tier_order,
       printf('%.2f', (base_rate + tier_premium) * 100)::DOUBLE AS rate_36,
       printf('%.2f', (base_rate + tier_premium + 0.0025) * 100)::DOUBLE AS rate_48,
       printf('%.2f', (base_rate + tier_premium + 0.005) * 100)::DOUBLE AS rate_60,
       printf('%.2f', (base_rate + tier_premium + 0.0075) * 100)::DOUBLE AS rate_72
FROM sheets
ORDER BY scenario_id NULLS FIRST, tier_order
