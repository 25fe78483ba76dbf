SELECT count(*) AS total_applications, sum(yes)::BIGINT AS approved, sum(no)::BIGINT AS declined,
       sum(1 - yes)::BIGINT AS not_approved,
       round((100 * avg(yes))::DECIMAL(38, 10), 1)::DOUBLE AS approval_rate_pct,
       round((100 * avg(1 - yes))::DECIMAL(38, 10), 1)::DOUBLE AS not_approved_pct
FROM ${marked_applications}
