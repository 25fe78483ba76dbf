WITH totals(report, row_count, total) AS (
    SELECT 'order_countries', count(*), 0::DOUBLE FROM ${order_countries}
    UNION ALL SELECT 'sales_overview', count(*), sum(total_orders) FROM ${sales_overview}
    UNION ALL SELECT 'revenue_by_country', count(*), fsum(total_revenue) FROM ${revenue_by_country}
    UNION ALL SELECT 'revenue_by_model', count(*), fsum(total_net_revenue) FROM ${revenue_by_model}
    UNION ALL SELECT 'shipping_by_country', count(*), sum(slowest) FROM ${shipping_by_country}
    UNION ALL SELECT 'fast_shipments', count(*), sum(days_to_ship) FROM ${fast_shipments}
    UNION ALL SELECT 'top_customers', count(*), fsum(total_revenue) FROM ${top_customers}
    UNION ALL SELECT 'monthly_sales', count(*), sum(total_units) FROM ${monthly_sales}
    UNION ALL SELECT 'running_revenue', count(*), fsum(running_total_revenue)
              FROM ${running_revenue}
    UNION ALL SELECT 'country_revenue_rank', count(*), sum(revenue_rank)
              FROM ${country_revenue_rank}
    UNION ALL SELECT 'order_vs_country_average', count(*), fsum(country_avg_revenue)
              FROM ${order_vs_country_average}
    UNION ALL SELECT 'above_average_countries', count(*), fsum(total_revenue)
              FROM ${above_average_countries}
)
SELECT report, row_count, coalesce(total, 0) AS control_total FROM totals
