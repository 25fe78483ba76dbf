SELECT state, count(*) AS funded_loans,
       coalesce(sum(loan_amount::DECIMAL(30, 8)), 0)::DOUBLE AS total_funded
FROM applications
WHERE decision = 'Approved' AND state IS NOT NULL
GROUP BY ALL
ORDER BY total_funded, state
