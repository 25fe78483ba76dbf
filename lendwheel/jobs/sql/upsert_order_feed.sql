SELECT * FROM bike_orders ANTI JOIN ${last_order_lines} USING (order_id)
UNION ALL
SELECT * REPLACE (order_date::VARCHAR AS order_date, ship_date::VARCHAR AS ship_date)
FROM ${last_order_lines}
