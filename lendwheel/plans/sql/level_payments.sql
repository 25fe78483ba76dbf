SELECT application_id, loan_amount, interest_rate, term_months,
       CASE WHEN term_months <= 0 THEN NULL
            WHEN r = 0 THEN loan_amount / term_months
            WHEN r > 0 THEN loan_amount * r / (1 - pow(1 + r, -term_months)) END AS monthly_payment
FROM (SELECT *, interest_rate / 1200 AS r FROM applications)
