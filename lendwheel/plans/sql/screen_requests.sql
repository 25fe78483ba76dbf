SELECT request_id, gate, rate, ltv, printf('%.2f', payment)::DOUBLE AS proposed_payment,
       back_end_dti,
       printf('%.2f', g * 0.15 * k / r)::DOUBLE AS max_loan_by_income,
       concat_ws(',', if(gate = 'LOW_SCORE', gate, NULL), if(over_ltv, 'LTV', NULL),
                 if(over_dti, 'DTI', NULL), if(amount > g * 0.15 * k / r, 'INCOME', NULL)) AS flags
FROM ${decisions}
