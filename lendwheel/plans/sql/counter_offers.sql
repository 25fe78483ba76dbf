SELECT request_id, counter_amount, decision = 'CONDITIONAL APPROVE' AS viable, monthly_payment,
       printf('%.2f', amount - approved_amount)::DOUBLE AS shortfall
FROM ${decisions}
WHERE decision = 'CONDITIONAL APPROVE' OR decline_code = 'COUNTER_TOO_LOW'
