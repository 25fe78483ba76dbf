SELECT order_date[:7] AS year_month, count(*) AS total_orders,
       sum(order_qty)::BIGINT AS total_units,
       round(sum(revenue), 2)::DOUBLE AS total_revenue,
       round(sum(net_revenue), 2)::DOUBLE AS total_profit
FROM ${decimal_orders}
GROUP BY ALL
ORDER BY year_month NULLS FIRST
