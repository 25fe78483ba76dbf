WITH spans AS (
    SELECT decision, if(min(credit_score) = max(credit_score), 0.5, 0)::DOUBLE AS pad,
           min(credit_score) - pad AS lo, max(credit_score) + pad AS hi
    FROM applications
    WHERE decision IN ('Approved', 'Declined') AND credit_score IS NOT NULL
    GROUP BY decision
), bins AS (
    SELECT decision, bin, lo + bin * ((hi - lo) / 20) AS bin_low,
           if(bin = 19, hi, lo + (bin + 1) * ((hi - lo) / 20)) AS bin_high
    FROM (SELECT *, unnest(range(20))::INT AS bin FROM spans)
)
SELECT *, (SELECT count(*) FROM applications a
           WHERE a.decision = bins.decision AND credit_score >= bin_low
             AND (credit_score < bin_high OR bin = 19)) AS applicants
FROM bins
ORDER BY decision, bin
