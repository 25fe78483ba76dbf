SELECT * FROM ${tier_decision_summary} ORDER BY tier_order
