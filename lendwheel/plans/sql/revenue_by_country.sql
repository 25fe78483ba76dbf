SELECT country, total_orders, total_units,
       round(gross, 2)::DOUBLE AS total_revenue,
       round(net, 2)::DOUBLE AS total_net_revenue,
       round(mean, 2)::DOUBLE AS avg_order_value,
       round((100 * gross / nullif(sum(gross) OVER (), 0))::DECIMAL(38, 10), 2)::DOUBLE
           AS revenue_share_pct
FROM ${country_totals}
ORDER BY total_revenue DESC NULLS LAST, country NULLS FIRST
