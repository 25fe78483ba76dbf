SELECT order_id, customer_name, country, order_date, ship_date, days_to_ship
FROM bike_orders
WHERE days_to_ship <= 3
ORDER BY days_to_ship, order_id
