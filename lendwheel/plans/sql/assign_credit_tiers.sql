SELECT request_id, credit_score, tier AS credit_tier, tier_premium, max_dti, max_ltv
FROM ${premiums}
