WITH points AS MATERIALIZED (
    UNPIVOT (SELECT if(decision = 'DECLINE', 'declined', 'accepted') AS outcome,
                    dti * 100 AS dti, ltv * 100 AS ltv
             FROM ${decision_facts})
    ON dti, ltv INTO NAME metric VALUE point
), spans AS (
    SELECT metric, outcome, if(min(point) = max(point), 0.5, 0)::DOUBLE AS pad,
           min(point) - pad AS lo, max(point) + pad AS hi
    FROM points
    GROUP BY metric, outcome
), bins AS (
    SELECT metric, outcome, bin, lo + bin * ((hi - lo) / 25) AS bin_low,
           if(bin = 24, hi, lo + (bin + 1) * ((hi - lo) / 25)) AS bin_high
    FROM (SELECT *, unnest(range(25))::INT AS bin FROM spans)
)
SELECT *, (SELECT count(*) FROM points p
           WHERE p.metric = bins.metric AND p.outcome = bins.outcome
             AND point >= bin_low AND (point < bin_high OR bin = 24)) AS requests
FROM bins
ORDER BY metric, outcome, bin
