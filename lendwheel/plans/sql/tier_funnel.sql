WITH funnel AS (
    SELECT credit_tier, count(*) AS applications,
           count(*) FILTER (decision = 'Approved') AS approved,
           count(*) FILTER (funded) AS funded, count(*) FILTER (defaulted) AS defaulted
    FROM ${application_outcomes}
    GROUP BY credit_tier
)
SELECT *, 100 * applications / sum(applications) OVER () AS application_share_pct,
       100 * funded / nullif(sum(funded) OVER (), 0) AS funded_share_pct,
       100 * defaulted / nullif(sum(defaulted) OVER (), 0) AS default_share_pct
FROM funnel
