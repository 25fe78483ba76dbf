SELECT varied.scenario_id, standard.decision AS standard_decision,
       varied.decision AS scenario_decision, count(*) AS requests,
       coalesce(fsum(standard.approved_amount), 0) AS standard_amount,
       coalesce(fsum(varied.approved_amount), 0) AS scenario_amount
FROM ${decisions} standard
JOIN ${scenario_decisions} varied USING (request_id)
WHERE varied.scenario_id IS NOT NULL
GROUP BY ALL
