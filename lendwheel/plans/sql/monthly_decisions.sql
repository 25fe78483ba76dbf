SELECT application_date[:7] AS month, sum(yes)::BIGINT AS approved, sum(no)::BIGINT AS declined,
       sum(1 - yes - no)::BIGINT AS other_decisions
FROM ${marked_applications}
WHERE decision IS NOT NULL
  AND length(application_date) = 10
  AND try_cast(application_date AS DATE)::VARCHAR = application_date
GROUP BY ALL
ORDER BY month
