SELECT earliest_order, latest_order FROM ${sales_overview}
