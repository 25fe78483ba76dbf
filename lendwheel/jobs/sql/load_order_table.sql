SELECT * EXCLUDE (line_id, received_at)
FROM ${valid_order_lines}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, line_id) = 1
