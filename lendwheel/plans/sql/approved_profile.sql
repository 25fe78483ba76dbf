SELECT round(avg(credit_score)::DECIMAL(38, 9), 0)::DOUBLE AS avg_credit_score,
       round(avg(annual_income)::DECIMAL(38, 9), 0)::DOUBLE AS avg_annual_income,
       round(avg(loan_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_loan_amount,
       round(avg(ltv_ratio)::DECIMAL(38, 10), 3)::DOUBLE AS avg_ltv,
       round(avg(dti_ratio)::DECIMAL(38, 10), 3)::DOUBLE AS avg_dti,
       round(avg(interest_rate)::DECIMAL(38, 10), 2)::DOUBLE AS avg_interest_rate
FROM ${marked_applications}
WHERE yes = 1
