WITH used AS (
    SELECT country, revenue, try_cast(order_date AS DATE) AS placed_on,
           try_cast(ship_date AS DATE) AS shipped_on
    FROM ${decimal_orders}
    WHERE placed_on::VARCHAR = order_date
      AND (ship_date IS NULL OR (shipped_on::VARCHAR = ship_date AND shipped_on >= placed_on))
),
days AS (SELECT DISTINCT country, unnest([placed_on, shipped_on]) AS day FROM used),
standing AS (
    SELECT used.*, day, shipped_on IS NULL OR shipped_on > day AS is_open
    FROM days JOIN used ON used.country IS NOT DISTINCT FROM days.country AND placed_on <= day
)
SELECT country, day, count(*) FILTER (placed_on = day) AS placed,
       count(*) FILTER (shipped_on = day) AS shipped, count(*) FILTER (is_open) AS open_orders,
       count(*) FILTER (is_open AND placed_on + 3 <= day) AS overdue_orders,
       round(coalesce(sum(revenue) FILTER (is_open), 0), 2)::DOUBLE AS open_revenue
FROM standing
GROUP BY country, day
