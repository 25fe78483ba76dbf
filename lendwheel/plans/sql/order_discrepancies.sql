WITH dated AS (
    SELECT *,
           CASE WHEN length(order_date) = 10 AND try_cast(order_date AS DATE)::VARCHAR = order_date
                 AND length(ship_date) = 10 AND try_cast(ship_date AS DATE)::VARCHAR = ship_date
                THEN try_cast(ship_date AS DATE) - try_cast(order_date AS DATE) END AS days_apart
    FROM bike_orders
), checks(order_id, figure, stored, expected, tolerance) AS (
    SELECT order_id, 'days_to_ship', days_to_ship::DOUBLE, days_apart::DOUBLE, 0::DOUBLE FROM dated
    UNION ALL
    SELECT order_id, 'revenue', revenue, item_price * order_qty, 0.011 FROM dated
    UNION ALL
    SELECT order_id, 'net_revenue', net_revenue, revenue - item_cost * order_qty, 0.011 FROM dated
    UNION ALL
    SELECT order_id, 'margin_pct', margin_pct, net_revenue / nullif(revenue, 0), 0.00011 FROM dated
)
SELECT order_id, figure, stored, expected FROM checks WHERE abs(stored - expected) > tolerance
