WITH facts AS (
    SELECT loan_id, '' AS year_month, NULL AS status, balance, is_open FROM ${loan_positions}
    UNION ALL
    SELECT loan_id, year_month, status, remaining_balance,
           (status IN ('Default', 'Paid Off')) IS NOT TRUE
    FROM ${monthly_reports}
),
months AS (SELECT DISTINCT year_month AS closed FROM facts WHERE year_month <> ''),
standing AS (
    SELECT closed, any_value(status) FILTER (year_month = closed) AS new_status,
           coalesce(arg_max(balance, year_month), 0)::DECIMAL(30, 8) AS after,
           coalesce(arg_max(balance, year_month) FILTER (year_month < closed), 0)::DECIMAL(30, 8)
               AS before,
           arg_max(is_open, year_month) AS now_open,
           coalesce(arg_max(is_open, year_month) FILTER (year_month < closed), false) AS was_open
    FROM months JOIN facts ON year_month <= closed
    GROUP BY closed, loan_id
)
SELECT closed AS year_month, sum(if(was_open, before, 0))::DOUBLE AS opening_balance,
       sum(if(now_open AND NOT was_open, after, 0))::DOUBLE AS added,
       sum(if(now_open AND was_open, before - after, 0))::DOUBLE AS repaid,
       sum(if(was_open AND new_status = 'Paid Off', before, 0))::DOUBLE AS paid_off,
       sum(if(was_open AND new_status = 'Default', before, 0))::DOUBLE AS defaulted,
       sum(if(now_open, after, 0))::DOUBLE AS closing_balance,
       count(*) FILTER (now_open) AS open_loans
FROM standing
GROUP BY closed
