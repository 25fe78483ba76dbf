SELECT funded_date, loan_id, round(principal, 2)::DOUBLE AS loan_amount,
       round(sum(principal) OVER history, 2)::DOUBLE AS running_portfolio_total
FROM (SELECT *, loan_amount::DECIMAL(30, 8) AS principal FROM ${funded_loans})
WINDOW history AS (ORDER BY funded_date NULLS FIRST, loan_id)
ORDER BY funded_date NULLS FIRST, loan_id
