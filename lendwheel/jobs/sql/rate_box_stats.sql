WITH rates AS (
    SELECT credit_tier AS tier, interest_rate AS rate,
           quantile_cont(interest_rate, [0.25, 0.5, 0.75]) OVER (PARTITION BY credit_tier) AS q
    FROM applications
    WHERE decision = 'Approved' AND interest_rate IS NOT NULL
), whiskers AS (
    SELECT *,
           least(q[1], min(rate) FILTER (rate >= q[1] - 1.5 * (q[3] - q[1])) OVER tier) AS low,
           greatest(q[3], max(rate) FILTER (rate <= q[3] + 1.5 * (q[3] - q[1])) OVER tier) AS high
    FROM rates
    WINDOW tier AS (PARTITION BY tier)
)
SELECT tier AS credit_tier, tier_order, count(rate) AS rates, q[1] AS q1, q[2] AS median,
       q[3] AS q3,
       low AS whisker_low, high AS whisker_high,
       count(*) FILTER (rate < low OR rate > high) AS outliers
FROM ${tiers} LEFT JOIN whiskers USING (tier)
GROUP BY ALL
ORDER BY tier_order
