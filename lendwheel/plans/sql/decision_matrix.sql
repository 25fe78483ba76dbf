WITH counts AS (
    SELECT tier, count(*) FILTER (decision = 'APPROVE') AS approve,
           count(*) FILTER (decision = 'CONDITIONAL APPROVE') AS conditional_approve,
           count(*) FILTER (decision = 'DECLINE') AS decline
    FROM ${decision_facts}
    GROUP BY ALL
)
SELECT tier, tier_order, counts.* EXCLUDE (tier)
FROM ${tiers} LEFT JOIN counts USING (tier)
ORDER BY tier_order
