SELECT avg_margin_pct, min_margin_pct, max_margin_pct FROM ${sales_overview}
