SELECT customer_name, country, count(*) AS orders, sum(order_qty)::BIGINT AS total_units,
       round(sum(revenue), 2)::DOUBLE AS total_revenue
FROM ${decimal_orders}
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, customer_name NULLS FIRST, country NULLS FIRST
LIMIT 10
