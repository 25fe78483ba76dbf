WITH months AS MATERIALIZED ${monthly_stages}
SELECT earlier.stage AS from_stage, later.stage AS to_stage, count(*) AS moves,
       coalesce(fsum(earlier.remaining_balance), 0) AS balance,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier.stage) AS roll_rate
FROM months earlier
JOIN months later
  ON later.loan_id = earlier.loan_id AND later.month = earlier.month + INTERVAL 1 MONTH
GROUP BY earlier.stage, later.stage
