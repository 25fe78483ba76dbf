SELECT country, round(gross, 2)::DOUBLE AS total_revenue,
       rank() OVER (ORDER BY gross DESC NULLS LAST) AS revenue_rank
FROM ${country_totals}
