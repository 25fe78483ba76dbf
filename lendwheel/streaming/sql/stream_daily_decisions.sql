SELECT make_timestamp(epoch_us(submitted_at))::DATE AS submitted_day,
       coalesce(credit_tier, 'N/A') AS tier, decision, count(*) AS requests,
       coalesce(fsum(approved_amount), 0) AS approved_total, avg(rate) AS avg_rate
FROM ${decisions}
GROUP BY 1, 2, 3
