WITH reports AS MATERIALIZED ${monthly_stages},
standing AS (
    SELECT calendar.month, stage, remaining_balance
    FROM (SELECT DISTINCT month FROM reports) calendar
    JOIN reports ON reports.month <= calendar.month
    QUALIFY reports.month = max(reports.month) OVER (PARTITION BY loan_id, calendar.month)
)
SELECT strftime(month, '%Y-%m') AS year_month, stage, count(*) AS loans,
       round(coalesce(sum(remaining_balance::DECIMAL(30, 8)), 0), 2)::DOUBLE AS balance,
       count(*) * 100 / sum(count(*)) OVER (PARTITION BY month) AS share_pct
FROM standing
GROUP BY month, stage
