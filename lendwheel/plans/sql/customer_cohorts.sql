WITH purchases AS (
    SELECT customer_name, country, revenue,
           date_trunc('month', try_cast(order_date AS DATE)) AS month,
           min(month) OVER (PARTITION BY customer_name, country) AS first_month
    FROM ${decimal_orders}
    WHERE customer_name IS NOT NULL
      AND length(order_date) = 10 AND try_cast(order_date AS DATE)::VARCHAR = order_date
), sizes AS (
    SELECT first_month, count(DISTINCT (customer_name, country)) AS size
    FROM purchases GROUP BY first_month
)
SELECT strftime(first_month, '%Y-%m') AS cohort,
       date_diff('month', first_month, month)::INT AS months_since,
       count(DISTINCT (customer_name, country)) AS customers,
       round(coalesce(sum(revenue), 0), 2)::DOUBLE AS revenue,
       customers * 100 / size AS retention_pct
FROM purchases JOIN sizes USING (first_month)
GROUP BY first_month, month, size
