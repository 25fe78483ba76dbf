SELECT application_id, loan_amount, annual_income / 12 * 0.15 AS max_payment,
       CASE WHEN term_months <= 0 THEN NULL
            WHEN r = 0 THEN max_payment * term_months
            WHEN r > 0 THEN max_payment * (1 - pow(1 + r, -term_months)) / r END AS max_loan,
       loan_amount > max_loan AS over_capacity
FROM (SELECT *, interest_rate / 1200 AS r FROM applications)
