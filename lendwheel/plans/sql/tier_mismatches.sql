SELECT credit_tier AS stored_tier, tier AS score_tier, count(*) AS applications,
       sum(yes)::BIGINT AS approved
FROM ${marked_applications}
LEFT JOIN ${tiers} ON credit_score BETWEEN lowest AND highest
WHERE credit_tier IS DISTINCT FROM tier
GROUP BY ALL
