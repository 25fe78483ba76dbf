SELECT order_id, customer_name, o.country, revenue,
       round(mean, 2)::DOUBLE AS country_avg_revenue,
       round(revenue::DECIMAL(30, 8) - mean, 2)::DOUBLE AS diff_from_country_avg
FROM bike_orders o
JOIN ${country_totals} c ON o.country IS NOT DISTINCT FROM c.country
ORDER BY o.country NULLS FIRST, diff_from_country_avg DESC NULLS LAST, order_id
