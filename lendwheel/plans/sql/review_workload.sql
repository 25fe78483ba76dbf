SELECT decision, recommendation, count(*) AS requests,
       coalesce(fsum(loan_amount_requested), 0) AS requested_amount, avg(scorecard) AS avg_scorecard
FROM ${manual_review_run} JOIN credit_requests USING (request_id)
WHERE recommendation IS NOT NULL
GROUP BY ALL
