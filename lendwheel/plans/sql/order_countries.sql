SELECT country FROM ${country_totals} ORDER BY 1 NULLS FIRST
