WITH RECURSIVE open_stages AS (
    SELECT unnest(['UNDER_30', 'LATE_30', 'LATE_60', 'LATE_90', 'UNKNOWN']) AS stage
), rates AS MATERIALIZED (
    SELECT * FROM ${delinquency_roll_rates} WHERE from_stage NOT IN ('DEFAULT', 'PAID_OFF')
), reached(stage, months_ahead, destination, chance) AS (
    SELECT stage, 0, stage, 1::DOUBLE FROM open_stages
    UNION ALL
    SELECT stage, months_ahead + 1, coalesce(to_stage, destination),
           sum(chance * coalesce(roll_rate, 1))
    FROM reached LEFT JOIN rates ON from_stage = destination
    WHERE months_ahead < 12
    GROUP BY 1, 2, 3
), today AS (
    SELECT stage, count(*) AS loans, fsum(remaining_balance) AS balance
    FROM (FROM ${monthly_stages} QUALIFY month = max(month) OVER (PARTITION BY loan_id))
    GROUP BY stage
)
SELECT stage, coalesce(loans, 0) AS loans, coalesce(balance, 0) AS balance,
       coalesce(chance, 0) AS default_probability, coalesce(balance * chance, 0) AS balance_at_risk
FROM open_stages
LEFT JOIN today USING (stage)
LEFT JOIN (FROM reached WHERE months_ahead = 12 AND destination = 'DEFAULT') USING (stage)
