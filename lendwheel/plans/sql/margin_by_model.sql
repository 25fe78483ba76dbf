SELECT model, avg_margin_pct, total_net_revenue AS total_profit
FROM ${revenue_by_model}
ORDER BY avg_margin_pct DESC NULLS LAST, model NULLS FIRST
