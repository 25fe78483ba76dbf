-- The unrounded figures of each country.
SELECT country, count(*) AS total_orders, sum(order_qty)::BIGINT AS total_units,
       sum(revenue) AS gross, sum(net_revenue) AS net, avg(revenue)::DECIMAL(38, 10) AS mean
FROM ${decimal_orders}
GROUP BY ALL
