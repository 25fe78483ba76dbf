-- Every request with its tier and its four premiums.
SELECT *,
       coalesce(term_months, 60) AS term,
       CASE WHEN vehicle_value > 0 THEN loan_amount_requested / vehicle_value END AS exact_ltv,
       2025 - vehicle_year::BIGINT AS age,
       CASE term WHEN 36 THEN 0 WHEN 48 THEN 0.0025 WHEN 60 THEN 0.005 WHEN 72 THEN 0.0075
                 ELSE 0.01 END::DOUBLE AS term_premium,
       CASE WHEN exact_ltv > 1.2 THEN 0.015 WHEN exact_ltv > 1.1 THEN 0.0075
            WHEN exact_ltv > 1 THEN 0.005 WHEN exact_ltv <= 1 THEN 0 END::DOUBLE AS ltv_premium,
       CASE WHEN age > 8 THEN 0.025 WHEN age > 6 THEN 0.015 WHEN age > 4 THEN 0.01
            WHEN age > 2 THEN 0.005 WHEN age <= 2 THEN 0 END::DOUBLE AS age_premium
FROM credit_requests
LEFT JOIN ${tiers} ON credit_score BETWEEN lowest AND highest
