SELECT credit_tier, count(*) AS total_apps, sum(yes)::BIGINT AS approved,
       sum(no)::BIGINT AS declined,
       round((100 * avg(yes))::DECIMAL(38, 10), 1)::DOUBLE AS approval_rate_pct,
       round(avg(credit_score)::DECIMAL(38, 10), 0)::DOUBLE AS avg_score,
       round(avg(interest_rate)::DECIMAL(38, 10), 2)::DOUBLE AS avg_rate_pct
FROM ${marked_applications}
GROUP BY ALL
ORDER BY avg_score DESC NULLS LAST, credit_tier NULLS FIRST
