SELECT count(*) AS total_orders, min(order_date) AS earliest_order, max(order_date) AS latest_order,
       round(avg(days_to_ship)::DECIMAL(38, 10), 1)::DOUBLE AS avg_days_to_ship,
       min(days_to_ship) AS fastest_shipment, max(days_to_ship) AS slowest_shipment,
       round((avg(margin_pct) * 100)::DECIMAL(38, 10), 2)::DOUBLE AS avg_margin_pct,
       round((min(margin_pct) * 100)::DECIMAL(38, 10), 2)::DOUBLE AS min_margin_pct,
       round((max(margin_pct) * 100)::DECIMAL(38, 10), 2)::DOUBLE AS max_margin_pct
FROM bike_orders
