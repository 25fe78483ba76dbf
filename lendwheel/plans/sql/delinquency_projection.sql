WITH RECURSIVE stages AS (
    SELECT unnest(['UNDER_30', 'LATE_30', 'LATE_60', 'LATE_90', 'DEFAULT', 'PAID_OFF', 'UNKNOWN'])
        AS stage
), rates AS MATERIALIZED (
    SELECT * FROM ${delinquency_roll_rates} WHERE from_stage NOT IN ('DEFAULT', 'PAID_OFF')
), projected(months_ahead, stage, loans) AS (
    SELECT 0, stage, count(*)::DOUBLE
    FROM (SELECT arg_max(stage, month) AS stage FROM ${monthly_stages} GROUP BY loan_id)
    GROUP BY stage
    UNION ALL
    SELECT months_ahead + 1, coalesce(to_stage, stage), sum(loans * coalesce(roll_rate, 1))
    FROM projected LEFT JOIN rates ON from_stage = stage
    WHERE months_ahead < 24
    GROUP BY 1, 2
)
SELECT months_ahead, stage, coalesce(loans, 0) AS expected_loans
FROM (SELECT stage, unnest(range(25))::INT AS months_ahead FROM stages)
LEFT JOIN projected USING (months_ahead, stage)
