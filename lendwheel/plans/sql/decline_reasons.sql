SELECT coalesce(credit_tier, 'N/A') AS tier, decline_code, flags, count(*) AS requests,
       coalesce(fsum(amount), 0) AS requested_amount,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY credit_tier) AS share_pct
FROM ${decisions} JOIN ${screen_requests} USING (request_id)
WHERE decision = 'DECLINE'
GROUP BY credit_tier, decline_code, flags
