SELECT country, round(gross, 2)::DOUBLE AS total_revenue
FROM ${country_totals}
QUALIFY gross * count(gross) OVER () > sum(gross) OVER ()
ORDER BY total_revenue DESC, country NULLS FIRST
