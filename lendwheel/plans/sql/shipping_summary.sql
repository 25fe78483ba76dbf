SELECT avg_days_to_ship, fastest_shipment, slowest_shipment FROM ${sales_overview}
