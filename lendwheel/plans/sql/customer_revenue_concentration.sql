WITH customers AS (
    SELECT customer_name, country, round(coalesce(sum(revenue), 0), 2) AS total
    FROM ${decimal_orders}
    GROUP BY ALL
)
SELECT customer_name, country, total::DOUBLE AS total_revenue,
       rank() OVER (ORDER BY total DESC) AS overall_rank,
       rank() OVER (PARTITION BY country ORDER BY total DESC) AS country_rank,
       100 * sum(total) OVER (ORDER BY total DESC) / nullif(sum(total) OVER (), 0)
           AS cumulative_share_pct
FROM customers
