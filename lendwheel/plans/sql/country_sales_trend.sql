WITH months AS (
    SELECT country, date_trunc('month', try_cast(order_date AS DATE)) AS month,
           round(sum(revenue), 2) AS revenue
    FROM ${decimal_orders}
    WHERE revenue IS NOT NULL
      AND length(order_date) = 10 AND try_cast(order_date AS DATE)::VARCHAR = order_date
    GROUP BY ALL
)
SELECT country, left(month::VARCHAR, 7) AS year_month, revenue::DOUBLE AS revenue,
       (SELECT e.revenue::DOUBLE FROM months e WHERE e.country IS NOT DISTINCT FROM m.country
        AND e.month = m.month - INTERVAL 1 MONTH) AS previous_month_revenue,
       (SELECT e.revenue::DOUBLE FROM months e WHERE e.country IS NOT DISTINCT FROM m.country
        AND e.month = m.month - INTERVAL 1 YEAR) AS previous_year_revenue,
       (sum(m.revenue) OVER (PARTITION BY country, year(month) ORDER BY month))::DOUBLE
           AS year_to_date,
       rank() OVER (PARTITION BY month ORDER BY m.revenue DESC) AS rank_in_month
FROM months m
