-- The orders with their amounts as decimals, which add up exactly.
SELECT * REPLACE (revenue::DECIMAL(30, 8) AS revenue, net_revenue::DECIMAL(30, 8) AS net_revenue)
FROM bike_orders
