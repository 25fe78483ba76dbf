WITH bands(figure, edges) AS (
    VALUES ('credit_score', [500, 550, 620, 680, 720, 780]::DOUBLE[]),
           ('annual_income', [30000, 45000, 60000, 80000, 110000, 150000]),
           ('loan_amount', [10000, 15000, 20000, 30000, 40000, 55000]),
           ('ltv_ratio', [0.80, 0.90, 1.00, 1.10]),
           ('term_months', [48, 60, 72, 84])
), applicants AS (
    SELECT true AS past, credit_score, annual_income, loan_amount, ltv_ratio, term_months
    FROM applications
    UNION ALL
    SELECT false, credit_score, annual_income, loan_amount_requested,
           CASE WHEN vehicle_value > 0 THEN loan_amount_requested / vehicle_value END, term_months
    FROM credit_requests
), counted AS (
    SELECT figure, edges,
           list_sum([(edge <= value)::INT FOR edge IN edges])::INT AS band,
           count(*) FILTER (past) AS applications, count(*) FILTER (NOT past) AS requests
    FROM applicants UNPIVOT INCLUDE NULLS (value FOR figure IN (COLUMNS(* EXCLUDE past)))
    JOIN bands USING (figure)
    GROUP BY ALL
), shares AS (
    SELECT *,
           (applications + 0.5) / sum(applications + 0.5) OVER (PARTITION BY figure) AS earlier,
           (requests + 0.5) / sum(requests + 0.5) OVER (PARTITION BY figure) AS later
    FROM counted
)
SELECT figure, band, edges[band] AS band_low, edges[band + 1] AS band_high, applications, requests,
       applications * 100 / nullif(sum(applications) OVER whole_figure, 0) AS applications_pct,
       requests * 100 / nullif(sum(requests) OVER whole_figure, 0) AS requests_pct,
       sum((later - earlier) * ln(later / earlier)) OVER whole_figure AS psi
FROM shares
WINDOW whole_figure AS (PARTITION BY figure)
