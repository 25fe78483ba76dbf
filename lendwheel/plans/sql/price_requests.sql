SELECT request_id, tier_premium, term_premium, ltv_premium, age_premium,
       round(0.055 + tier_premium + term_premium + ltv_premium + age_premium, 4) AS rate
FROM ${premiums}
