SELECT state, count(*) AS total_apps, sum(yes)::BIGINT AS approved,
       round(avg(credit_score)::DECIMAL(38, 10), 0)::DOUBLE AS avg_score,
       round(sum(if(yes = 1, loan_amount, 0)::DECIMAL(30, 8)), 2)::DOUBLE AS total_funded
FROM ${marked_applications}
GROUP BY ALL
ORDER BY total_funded DESC NULLS LAST, state NULLS FIRST
