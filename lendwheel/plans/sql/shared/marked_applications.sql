-- The applications with a one or a zero for each of the two usual decisions.
SELECT *, (decision IS NOT DISTINCT FROM 'Approved')::INT AS yes,
       (decision IS NOT DISTINCT FROM 'Declined')::INT AS no
FROM applications
