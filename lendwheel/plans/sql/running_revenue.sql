SELECT order_date, order_id, revenue,
       round(sum(revenue::DECIMAL(30, 8)) OVER history, 2)::DOUBLE AS running_total_revenue
FROM bike_orders
WINDOW history AS (ORDER BY order_date NULLS FIRST, order_id)
ORDER BY order_date NULLS FIRST, order_id
