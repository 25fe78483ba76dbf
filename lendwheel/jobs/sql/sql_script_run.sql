SELECT 1 AS statement, count(*) AS row_count, 4 AS column_count,
       coalesce(sum(revenue), 0)::DOUBLE AS control_total
FROM ${decimal_orders}
WHERE days_to_ship > 3
UNION ALL
SELECT 2, count(DISTINCT (country, state_province, sub_category)), 4, coalesce(sum(order_qty), 0)
FROM bike_orders
UNION ALL
SELECT 3, count(*), 5, coalesce(sum(remaining_balance::DECIMAL(30, 8)), 0)
FROM applications JOIN loan_performance USING (application_id)
