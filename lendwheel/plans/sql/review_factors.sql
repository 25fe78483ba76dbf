WITH tests AS (
    SELECT request_id,
           [if(credit_score >= 600, 'WORKABLE_SCORE', NULL),
            if(months_at_job >= 24, 'STABLE_JOB', NULL),
            if(months_at_job BETWEEN 12 AND 23, 'ADEQUATE_JOB', NULL),
            if(nullif(savings_balance, 0) >= amount * 0.20, 'SAVINGS', NULL),
            if(co_applicant_score >= 680, 'CO_APPLICANT', NULL),
            if(income_type IS NULL OR income_type = 'W2', 'W2_INCOME', NULL),
            if(exact_ltv <= 1.10, 'MANAGEABLE_LTV', NULL)] AS "STRENGTH",
           [if(credit_score < 570, 'LOW_SCORE', NULL),
            if(previous_repo, 'PRIOR_REPO', NULL),
            if(back_end_dti > 0.50, 'ELEVATED_DTI', NULL),
            if(back_end_dti > 0.43 AND back_end_dti <= 0.50, 'BORDERLINE_DTI', NULL),
            if(income_type = 'Self-Employed', 'SELF_EMPLOYED', NULL),
            if(nullif(months_at_job, 0) < 6, 'NEW_JOB', NULL),
            if(exact_ltv > 1.20, 'HIGH_LTV', NULL)] AS "CONCERN"
    FROM ${decisions}
    WHERE decision IN ('DECLINE', 'CONDITIONAL APPROVE')
), held AS (
    SELECT request_id, kind, [code FOR code IN codes IF code IS NOT NULL] AS factors
    FROM (UNPIVOT tests ON "STRENGTH", "CONCERN" INTO NAME kind VALUE codes)
)
SELECT request_id, kind, generate_subscripts(factors, 1)::INT AS position, unnest(factors) AS factor
FROM held
