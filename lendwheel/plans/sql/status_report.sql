SELECT status, count(*) AS loan_count,
       round_even(100 * coalesce(sum(remaining_balance::DECIMAL(30, 8)), 0), 0) / 100
           AS total_balance,
       round_even((10000 * count(*) / sum(count(*)) OVER ())::DECIMAL(38, 8), 0) / 100 AS pct
FROM loan_performance
WHERE status IS NOT NULL
GROUP BY status
ORDER BY loan_count DESC, status
