WITH banded AS (
    SELECT *, 5 - len([edge FOR edge IN [0.8, 0.9, 1.0, 1.1] IF ltv_ratio < edge]) AS band
    FROM ${funded_loans}
)
SELECT ['Under 80%', '80-89%', '90-99%', '100-109%', '110%+'][band] AS ltv_bucket,
       count(*) AS loans, count(*) FILTER (status = 'Default') AS defaults,
       round((100 * defaults / loans)::DECIMAL(38, 10), 1)::DOUBLE AS default_rate_pct
FROM banded
GROUP BY band
ORDER BY min(ltv_ratio) NULLS FIRST
