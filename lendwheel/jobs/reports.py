"""Report jobs. Each job writes one table per report, named after the report, then a summary.

A job pre-aggregates a large table once and computes all its aggregate reports from the result.
"""

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendwheel.jobs.report_run import Report, ReportRun, control_totals
from lendwheel.operators import (
    approvals,
    decisions,
    distributions,
    portfolio,
    pricing,
    sales,
)
from lendwheel.operators.loan_book import funded_applications
from lendwheel.operators.underwriting import decide_requests
from lendwheel.policy import STANDARD_AS_OF, STANDARD_POLICY, Policy
from lendwheel.sources.tables import LOAN_BOOK_TABLES, read_loan_book, read_table
from lendwheel.storage.scratch import cached, materialize, create_scratch_dir
from lendwheel.storage.stored import StoredTable

type Operator = Callable[..., DataFrame]

# Maps each report to the column summed for its control total. The largest reports come first.
_SALES_REPORTS = {
    sales.running_revenue: "running_total_revenue",
    sales.order_vs_country_average: "country_avg_revenue",
    sales.fast_shipments: "days_to_ship",
    sales.top_customers: "total_revenue",
    sales.country_revenue_rank: "revenue_rank",
    sales.revenue_by_country: "total_revenue",
    sales.revenue_by_model: "total_net_revenue",
    sales.monthly_sales: "total_units",
    sales.shipping_by_country: "slowest",
    sales.above_average_countries: "total_revenue",
    sales.order_countries: None,
    sales.sales_overview: "total_orders",
}
_FUNDED_LOAN_REPORTS = {
    portfolio.running_funded_total: "running_portfolio_total",
    portfolio.above_average_ltv: "loan_amount",
    portfolio.delinquent_loans: "remaining_balance",
    portfolio.default_by_tier: "defaults",
    portfolio.default_by_ltv: "loans",
    portfolio.projected_interest: "projected_interest_income",
}
_APPLICATION_REPORTS = {
    approvals.loan_rank_in_tier: "rank_in_tier",
    approvals.high_risk_applications: "loan_amount",
    approvals.applications_by_state: "total_funded",
    approvals.approval_by_tier: "declined",
    approvals.risk_exposure_by_tier: "approved_loans",
    approvals.approval_by_score_band: "total",
    approvals.approval_overview: "approved",
    approvals.approved_profile: "avg_loan_amount",
}
_LOAN_REPORTS = {portfolio.status_breakdown: "total_exposure"}


def sales_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the twelve sales reports and return the row count and control total of each."""
    run = ReportRun(
        spark, data_dir, output_dir, ["bike_orders"], "sales_control_totals"
    )
    orders = read_table(spark, data_dir, "bike_orders")
    order_level_reports = (
        sales.running_revenue,
        sales.fast_shipments,
        sales.top_customers,
    )
    preaggregated = materialize(sales.preaggregate_orders(orders))
    published = run.publish_all(
        _bind_reports(_SALES_REPORTS, preaggregated)
        | _bind_reports(order_level_reports, orders)
        | _bind_reports([sales.order_vs_country_average], orders, preaggregated)
    )
    return run.finish(control_totals(published, _key_by_operator_name(_SALES_REPORTS)))


def portfolio_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fifteen loan-book reports and return the row count and control total of each."""
    run = ReportRun(
        spark, data_dir, output_dir, LOAN_BOOK_TABLES, "portfolio_control_totals"
    )
    applications, loans = read_loan_book(spark, data_dir)
    preaggregated = materialize(approvals.preaggregate_applications(applications))
    detail_reports = (approvals.loan_rank_in_tier, approvals.high_risk_applications)
    aggregate_reports = (
        portfolio.default_by_tier,
        portfolio.default_by_ltv,
        portfolio.projected_interest,
    )
    unused_columns = (
        "application_date",
        "annual_income",
        "dti_ratio",
        "decision",
        "state",
    )
    with cached(
        funded_applications(applications.drop(*unused_columns), loans)
    ) as funded:
        published = run.publish_all(
            _bind_reports(_FUNDED_LOAN_REPORTS, applications, loans)
            | _bind_reports(aggregate_reports, funded)
            | _bind_reports(_APPLICATION_REPORTS, preaggregated)
            | _bind_reports(detail_reports, applications)
            | _bind_reports(_LOAN_REPORTS, loans)
        )
    control_columns = _key_by_operator_name(
        _FUNDED_LOAN_REPORTS | _APPLICATION_REPORTS | _LOAN_REPORTS
    )
    return run.finish(control_totals(published, control_columns))


def portfolio_findings_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the source tables for the portfolio review charts and return ``key_findings``."""
    run = ReportRun(spark, data_dir, output_dir, LOAN_BOOK_TABLES, "key_findings")
    applications, loans = read_loan_book(spark, data_dir)
    preaggregated = materialize(approvals.preaggregate_applications(applications))
    approval_reports = (
        approvals.approval_overview,
        approvals.tier_approval_report,
        approvals.monthly_decisions,
        approvals.funded_by_state,
    )
    funded = funded_applications(applications, loans)
    with cached(
        portfolio.count_defaults(funded, "credit_tier", "ltv_ratio")
    ) as default_counts:
        published = run.publish_all(
            _bind_reports(
                [portfolio.tier_default_report, portfolio.ltv_default_report],
                default_counts,
            )
            | _bind_reports(
                [distributions.rate_box_stats, distributions.score_histogram],
                applications,
            )
            | _bind_reports(approval_reports, preaggregated)
            | _bind_reports([portfolio.status_report], loans)
        )
    run.publish_all(
        _bind_reports(
            [distributions.rate_outliers], applications, published["rate_box_stats"]
        )
    )
    return run.finish(
        portfolio.key_findings(preaggregated, loans, published["tier_default_report"])
    )


def rate_box_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return box plot statistics of approved rates by tier, and write ``rate_outliers``."""
    output_table = partial(
        StoredTable, spark, output_dir or create_scratch_dir(spark, "rate-boxes")
    )
    applications = read_table(spark, data_dir, "applications")
    box_stats = output_table("rate_box_stats").replace(
        distributions.rate_box_stats(applications)
    )
    output_table("rate_outliers").replace(
        distributions.rate_outliers(applications, box_stats)
    )
    return box_stats.orderBy("tier_order")


def decision_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Compute the credit decisions once, write the six reports and return the summary by tier."""
    input_tables = ["credit_requests", "policy_scenarios"]
    run = ReportRun(
        spark,
        data_dir,
        output_dir,
        input_tables,
        "tier_decision_summary",
        (policy, as_of),
    )
    requests, scenarios = (read_table(spark, data_dir, name) for name in input_tables)
    facts = run.publish(
        "decision_facts",
        lambda: decisions.decision_facts(decide_requests(requests, policy, as_of)),
    )
    run.publish_all(
        _bind_reports(
            [
                decisions.ratio_histograms,
                decisions.rate_vs_score,
                decisions.decision_mix,
            ],
            facts,
        )
        | _bind_reports([decisions.decision_matrix], facts, policy.tier_names)
        | _bind_reports([pricing.rate_sheet], scenarios, policy)
    )
    summary = run.finish(decisions.tier_decision_summary(facts, policy.tier_names))
    return summary.orderBy("tier_order")


def _bind_reports(operators: Iterable[Operator], *args: object) -> dict[str, Report]:
    """Bind ``args`` to each operator and return the resulting reports, keyed by operator name."""
    return {operator.__name__: partial(operator, *args) for operator in operators}


def _key_by_operator_name(
    control_columns: Mapping[Operator, str | None],
) -> dict[str, str | None]:
    return {operator.__name__: column for operator, column in control_columns.items()}
