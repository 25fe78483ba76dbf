-- The standard policy's tiers.
SELECT * FROM (VALUES
    ('Super Prime', 1, 720, 850, 0.00::DOUBLE, 0.50::DOUBLE, 1.20::DOUBLE),
    ('Prime', 2, 680, 719, 0.02, 0.48, 1.20),
    ('Near Prime', 3, 620, 679, 0.06, 0.43, 1.15),
    ('Subprime', 4, 550, 619, 0.12, 0.38, 1.10),
    ('Deep Subprime', 5, 300, 549, 0.19, 0.33, 1.05)
) AS tiers(tier, tier_order, lowest, highest, tier_premium, max_dti, max_ltv)
