WITH totals(report, row_count, total) AS (
    SELECT 'approval_overview', count(*), sum(approved)::DOUBLE FROM ${approval_overview}
    UNION ALL SELECT 'approved_profile', count(*), fsum(avg_loan_amount) FROM ${approved_profile}
    UNION ALL SELECT 'approval_by_tier', count(*), sum(declined) FROM ${approval_by_tier}
    UNION ALL SELECT 'risk_exposure_by_tier', count(*), sum(approved_loans)
              FROM ${risk_exposure_by_tier}
    UNION ALL SELECT 'high_risk_applications', count(*), fsum(loan_amount)
              FROM ${high_risk_applications}
    UNION ALL SELECT 'default_by_tier', count(*), sum(defaults) FROM ${default_by_tier}
    UNION ALL SELECT 'default_by_ltv', count(*), sum(loans) FROM ${default_by_ltv}
    UNION ALL SELECT 'status_breakdown', count(*), fsum(total_exposure) FROM ${status_breakdown}
    UNION ALL SELECT 'delinquent_loans', count(*), fsum(remaining_balance) FROM ${delinquent_loans}
    UNION ALL SELECT 'projected_interest', count(*), fsum(projected_interest_income)
              FROM ${projected_interest}
    UNION ALL SELECT 'applications_by_state', count(*), fsum(total_funded)
              FROM ${applications_by_state}
    UNION ALL SELECT 'loan_rank_in_tier', count(*), sum(rank_in_tier) FROM ${loan_rank_in_tier}
    UNION ALL SELECT 'running_funded_total', count(*), fsum(running_portfolio_total)
              FROM ${running_funded_total}
    UNION ALL SELECT 'above_average_ltv', count(*), fsum(loan_amount) FROM ${above_average_ltv}
    UNION ALL SELECT 'approval_by_score_band', count(*), sum(total) FROM ${approval_by_score_band}
)
SELECT report, row_count, coalesce(total, 0) AS control_total FROM totals
