WITH entries AS (
    SELECT recovery_id, loan_id, recovery_date, round(amount::DECIMAL(30, 8), 2) AS cash,
           round(greatest(balance, 0)::DECIMAL(30, 8), 2) AS debt,
           CASE WHEN loan_id IS NULL OR amount IS NULL THEN 'INCOMPLETE'
                WHEN defaulted THEN 'POSTED' WHEN NOT defaulted THEN 'NOT_DEFAULTED'
                ELSE 'UNKNOWN_LOAN' END AS outcome
    FROM (SELECT DISTINCT * FROM loan_recoveries) LEFT JOIN ${loan_positions} USING (loan_id)
),
running AS (
    SELECT *, CASE WHEN outcome = 'POSTED' THEN sum(cash) OVER so_far END AS received
    FROM entries
    WINDOW so_far AS (PARTITION BY loan_id ORDER BY recovery_date, recovery_id)
)
SELECT recovery_id, loan_id, recovery_date, cash::DOUBLE AS amount, outcome,
       received::DOUBLE AS recovered_to_date,
       (greatest(debt, received) - received)::DOUBLE AS still_owed,
       (received - least(debt, received))::DOUBLE AS surplus
FROM running
