WITH banded AS (
    SELECT *, len([edge FOR edge IN [0, 0.8, 0.9, 1.0, 1.1, 99] IF ltv_ratio > edge]) AS band
    FROM ${funded_loans}
)
SELECT ['<80%', '80-89%', '90-99%', '100-109%', '110%+'][band] AS ltv_bucket,
       count(*) AS loans, count(*) FILTER (status = 'Default') AS defaults,
       round_even((10000 * defaults / loans)::DECIMAL(38, 8), 0) / 100 AS default_rate_pct
FROM banded
WHERE band BETWEEN 1 AND 5
GROUP BY band
ORDER BY band
