WITH models AS (
    SELECT model, count(*) AS orders, sum(order_qty) AS units, sum(revenue) AS gross,
           sum(net_revenue) AS net, 100 * avg(margin_pct) AS margin
    FROM ${decimal_orders}
    GROUP BY ALL
)
SELECT model, orders AS total_orders, units::BIGINT AS total_units,
       round(gross, 2)::DOUBLE AS total_revenue,
       round(net, 2)::DOUBLE AS total_net_revenue,
       round(margin::DECIMAL(38, 10), 2)::DOUBLE AS avg_margin_pct
FROM models
ORDER BY total_revenue DESC NULLS LAST, model NULLS FIRST
