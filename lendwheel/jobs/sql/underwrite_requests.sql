SELECT request_id, decision, decline_code, credit_tier, rate, ltv, back_end_dti, approved_amount,
       monthly_payment
FROM ${decisions}
