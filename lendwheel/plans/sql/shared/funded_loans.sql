-- Each loan row next to each application row with its id.
SELECT * FROM loan_performance JOIN applications USING (application_id)
