SELECT request_id, credit_score, rate * 100 AS apr_pct FROM ${decisions} WHERE rate IS NOT NULL
