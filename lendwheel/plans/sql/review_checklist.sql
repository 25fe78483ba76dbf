SELECT request_id, unnest([1, 2, 3, 4, 5, 6]) AS position,
       unnest(['PROOF_OF_PAY', 'CREDIT_REPORT', 'REPO_CONFIRMED', 'CO_APPLICANT', 'JOB_TENURE',
               'INCOME_TYPE']) AS item,
       unnest([true, true, previous_repo IS TRUE, co_applicant_score IS NOT NULL,
               months_at_job IS NOT NULL, true]) AS done
FROM ${decisions}
WHERE decision IN ('DECLINE', 'CONDITIONAL APPROVE')
