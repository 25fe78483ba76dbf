-- Every request decided under the standard policy (null scenario_id) and under each scenario.
WITH policies AS (
    SELECT scenario_id, base_rate, min_score, payment_cap, dti_shift, ltv_shift
    FROM policy_scenarios
    UNION ALL SELECT NULL, 0.055, 500, 0.15, 0, 0
), gated AS (
    SELECT *,
           CASE WHEN credit_score IS NULL THEN 'INVALID'
                WHEN credit_score < min_score THEN 'LOW_SCORE'
                WHEN tier IS NULL THEN 'NO_TIER'
                WHEN annual_income > 0 AND vehicle_value > 0 AND term > 0
                     AND existing_monthly_debt IS NOT NULL AND loan_amount_requested IS NOT NULL
                     AND vehicle_year IS NOT NULL THEN 'PASSED'
                ELSE 'INVALID' END AS gate
    FROM (SELECT *, unnest((SELECT list(policies) FROM policies), recursive := true)
    FROM ${premiums})
), priced AS (
    SELECT *,
           loan_amount_requested AS amount,
           annual_income / 12 AS g,
           CASE WHEN gate = 'PASSED'
                THEN base_rate + tier_premium + term_premium + ltv_premium + age_premium END AS apr,
           apr / 12 AS r,
           1 - pow(1 + r, -term::DOUBLE) AS k
    FROM gated
), checked AS (
    SELECT *,
           CASE WHEN r = 0 THEN amount / term ELSE amount * r / k END AS payment,
           (existing_monthly_debt + payment) / g AS exact_dti,
           gate = 'PASSED' AND exact_ltv > max_ltv + ltv_shift AS over_ltv,
           exact_dti > max_dti + dti_shift AS over_dti,
           payment > g * payment_cap AS over_income,
           printf('%.2f', vehicle_value * (max_ltv + ltv_shift))::DOUBLE AS counter_amount
    FROM priced
), decided AS (
    SELECT *,
           CASE WHEN gate IN ('LOW_SCORE', 'NO_TIER') THEN gate
                WHEN over_dti OR over_income THEN 'POLICY_BREACH'
                WHEN over_ltv AND counter_amount < amount * 0.8 THEN 'COUNTER_TOO_LOW'
           END AS decline_code,
           CASE WHEN gate = 'INVALID' THEN 'INVALID'
                WHEN decline_code IS NOT NULL THEN 'DECLINE'
                WHEN over_ltv THEN 'CONDITIONAL APPROVE'
                ELSE 'APPROVE' END AS decision
    FROM checked
)
SELECT *,
       CASE WHEN gate = 'PASSED' THEN tier END AS credit_tier,
       printf('%.4f', apr)::DOUBLE AS rate,
       CASE WHEN gate = 'PASSED' THEN printf('%.3f', exact_ltv)::DOUBLE END AS ltv,
       printf('%.3f', exact_dti)::DOUBLE AS back_end_dti,
       CASE decision WHEN 'APPROVE' THEN amount
                     WHEN 'CONDITIONAL APPROVE' THEN counter_amount END AS approved_amount,
       printf('%.2f', CASE WHEN r = 0 THEN approved_amount / term
                           ELSE approved_amount * r / k END)::DOUBLE AS monthly_payment
FROM decided
