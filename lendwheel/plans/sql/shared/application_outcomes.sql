-- Every application row, with whether it was funded and whether it defaulted.
SELECT *,
       EXISTS (FROM loan_performance l WHERE l.application_id = a.application_id) AS funded,
       EXISTS (FROM loan_performance l
               WHERE l.application_id = a.application_id AND status = 'Default') AS defaulted
FROM applications a
