WITH counts AS (
    SELECT request_id, count(*) FILTER (kind = 'STRENGTH') AS good,
           count(*) FILTER (kind = 'CONCERN') AS bad
    FROM ${review_factors}
    GROUP BY ALL
)
SELECT request_id, decision,
       if(decision IN ('APPROVE', 'INVALID'), NULL, coalesce(good, 0))::INT AS strengths,
       if(decision IN ('APPROVE', 'INVALID'), NULL, coalesce(bad, 0))::INT AS concerns,
       (strengths - 1.5 * concerns)::DOUBLE AS scorecard,
       CASE WHEN scorecard IS NULL THEN NULL
            WHEN previous_repo THEN 'DECLINE_REPO'
            WHEN credit_score < 540 THEN 'DECLINE_SCORE'
            WHEN scorecard >= 2 THEN 'APPROVE_WITH_CONDITIONS'
            WHEN scorecard >= 0 THEN 'COUNTER_OFFER'
            ELSE 'DECLINE_RISK' END AS recommendation
FROM ${decisions} LEFT JOIN counts USING (request_id)
