-- The area under the curve from the positives' rank sum (Mann and Whitney, 1947).
WITH labelled AS (
    SELECT *, 'approval' AS target,
           CASE decision WHEN 'Approved' THEN true WHEN 'Declined' THEN false END AS positive
    FROM applications
    UNION ALL BY NAME
    SELECT *, 'default' AS target, defaulted AS positive FROM ${application_outcomes} WHERE funded
), figures AS (
    UNPIVOT (SELECT target, positive, credit_score::DOUBLE AS credit_score, annual_income,
                    loan_amount, ltv_ratio, dti_ratio
             FROM labelled WHERE positive IS NOT NULL)
    ON credit_score, annual_income, loan_amount, ltv_ratio, dti_ratio INTO NAME factor VALUE figure
), ranked AS (
    SELECT *, rank() OVER ascending + count(*) OVER ascending AS doubled_rank
    FROM figures
    WINDOW ascending AS (PARTITION BY target, factor ORDER BY figure)
), layout AS (
    SELECT target,
           unnest(['credit_score', 'annual_income', 'loan_amount', 'ltv_ratio', 'dti_ratio'])
               AS factor
    FROM (VALUES ('approval'), ('default')) AS targets(target)
), tallies AS (
    SELECT target, factor, count(*) FILTER (positive) AS p, count(*) FILTER (NOT positive) AS n,
           sum(doubled_rank) FILTER (positive) - p * (p + 1) AS doubled_wins
    FROM layout LEFT JOIN ranked USING (target, factor)
    GROUP BY target, factor
)
SELECT target, factor, p AS positives, n AS negatives, doubled_wins / nullif(2 * p * n, 0) AS auc,
       CASE WHEN p * n > 0 THEN rank() OVER strongest END::INT AS strength_rank
FROM tallies
WINDOW strongest AS (PARTITION BY target
                     ORDER BY abs(doubled_wins - p * n) / nullif(p * n, 0) DESC NULLS LAST)
