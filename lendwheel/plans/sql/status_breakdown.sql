SELECT status, count(*) AS loan_count,
       round(sum(remaining_balance::DECIMAL(30, 8)), 2)::DOUBLE AS total_exposure,
       round(avg(remaining_balance)::DECIMAL(38, 9), 2)::DOUBLE AS avg_balance,
       round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(38, 10), 1)::DOUBLE
           AS pct_of_portfolio
FROM loan_performance
GROUP BY status
ORDER BY loan_count DESC, status NULLS FIRST
