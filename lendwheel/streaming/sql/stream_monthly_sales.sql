SELECT left(order_date::VARCHAR, 7) AS year_month, country, count(*) AS total_orders,
       sum(order_qty)::BIGINT AS total_units,
       round(sum(revenue::DECIMAL(30, 8)), 2)::DOUBLE AS total_revenue,
       round(sum(net_revenue::DECIMAL(30, 8)), 2)::DOUBLE AS total_profit
FROM ${last_order_lines}
GROUP BY ALL
