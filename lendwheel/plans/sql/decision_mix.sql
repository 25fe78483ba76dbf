SELECT decision, count(*) AS requests,
       printf('%.1f', count(*) / sum(count(*)) OVER () * 100)::DOUBLE AS share_pct
FROM ${decisions}
GROUP BY decision
ORDER BY requests DESC, decision
