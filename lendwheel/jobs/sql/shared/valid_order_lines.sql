-- The feed's valid lines, typed.
WITH split AS (
    SELECT line_id, received_at,
           [nullif(CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
            FOR raw IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM order_feed
    WHERE regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),){18}')
)
SELECT line_id, received_at, f[1] AS order_id,
       try_cast(f[2] AS DOUBLE) AS item_cost, try_cast(f[3] AS DOUBLE) AS item_price,
       try_cast(f[4] AS DATE) AS order_date, try_cast(f[5] AS DATE) AS ship_date,
       try_cast(f[6] AS INT) AS days_to_ship, f[7] AS customer_name, f[8] AS city,
       f[9] AS state_province, f[10] AS country, f[11] AS sub_category, f[12] AS product_name,
       f[13] AS color, f[14] AS model, try_cast(f[15] AS INT) AS order_qty,
       try_cast(f[16] AS DOUBLE) AS revenue, try_cast(f[17] AS DOUBLE) AS net_revenue,
       try_cast(f[18] AS DOUBLE) AS margin_pct
FROM split
WHERE f[1] IS NOT NULL
  AND list_bool_and([x IS NULL OR (regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')
                                   AND isfinite(try_cast(x AS DOUBLE)) IS TRUE)
                     FOR x IN [f[2], f[3], f[16], f[17], f[18]]])
  AND list_bool_and([x IS NULL
                     OR (regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS INT) IS NOT NULL)
                     FOR x IN [f[6], f[15]]])
  AND list_bool_and([x IS NULL
                     OR (length(x) = 10 AND try_cast(x AS DATE)::VARCHAR IS NOT DISTINCT FROM x)
                     FOR x IN [f[4], f[5]]])
