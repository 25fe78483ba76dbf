SELECT count(*) AS total_orders FROM bike_orders
