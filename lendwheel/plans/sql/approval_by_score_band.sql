WITH banded AS (
    SELECT *, len([edge FOR edge IN [550, 620, 680, 750] IF credit_score >= edge]) AS band
    FROM ${marked_applications}
)
SELECT ['400-549 (Deep Subprime)', '550-619 (Subprime)', '620-679 (Near Prime)', '680-749 (Prime)',
        '750-850 (Super Prime)'][band + 1] AS score_bucket,
       count(*) AS total, sum(yes)::BIGINT AS approved,
       round((100 * avg(yes))::DECIMAL(38, 10), 1)::DOUBLE AS approval_pct,
       round(avg(interest_rate)::DECIMAL(38, 10), 2)::DOUBLE AS avg_rate
FROM banded
GROUP BY band
ORDER BY band DESC
