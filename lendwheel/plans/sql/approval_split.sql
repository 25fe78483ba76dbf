SELECT count(*) AS total_applications,
       count(*) FILTER (yes = 1) AS approved, count(*) FILTER (yes = 0) AS declined,
       printf('%.1f', sum(yes) / count(*) * 100)::DOUBLE AS approved_pct,
       printf('%.1f', sum(1 - yes) / count(*) * 100)::DOUBLE AS declined_pct
FROM ${marked_applications}
