SELECT application_id, credit_tier, interest_rate
FROM applications JOIN ${rate_box_stats} USING (credit_tier)
WHERE decision = 'Approved' AND interest_rate NOT BETWEEN whisker_low AND whisker_high
