WITH approvals AS (SELECT application_id FROM applications WHERE decision = 'Approved')
SELECT 'APPROVED_NOT_FUNDED' AS issue, application_id, NULL::BIGINT AS loan_id
FROM approvals ANTI JOIN loan_performance USING (application_id)
UNION
SELECT 'NO_APPLICATION', application_id, loan_id
FROM loan_performance ANTI JOIN applications USING (application_id)
UNION
SELECT 'FUNDED_NOT_APPROVED', application_id, loan_id
FROM loan_performance SEMI JOIN applications USING (application_id)
                      ANTI JOIN approvals USING (application_id)
UNION
SELECT 'FUNDED_TWICE', application_id, loan_id
FROM loan_performance l
WHERE EXISTS (FROM loan_performance o
              WHERE o.application_id = l.application_id AND o.loan_id <> l.loan_id)
