SELECT country, round(avg(days)::DECIMAL(38, 10), 1)::DOUBLE AS avg_days_to_ship,
       min(days) AS fastest, max(days) AS slowest
FROM (SELECT country, days_to_ship AS days FROM bike_orders)
GROUP BY ALL
ORDER BY avg_days_to_ship NULLS FIRST, country NULLS FIRST
