"""Queries over the funded loans, their applications and servicer reports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lendwheel.models import credit_loss, odds, roll_forward, tier_cutoffs
from lendwheel.operators import (
    amortization,
    audits,
    portfolio,
    recoveries,
    risk,
    servicing,
    survival,
)
from lendwheel.operators.loan_book import (
    DELINQUENT_DAYS,
    funded_applications,
    build_loan_positions,
    add_credit_tiers,
)
from lendwheel.policy import STANDARD_POLICY, Policy
from lendwheel.sources.tables import LOAN_BOOK_TABLES, read_loan_book, read_table
from lendwheel.storage.scratch import materialize


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications and funded loans."""
    return audits.table_overview(
        {name: read_table(spark, data_dir, name) for name in LOAN_BOOK_TABLES}
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null keys that would distort the reports."""
    return audits.find_loan_book_key_violations(*read_loan_book(spark, data_dir))


def funding_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between approved applications and funded loans."""
    return audits.funding_reconciliation(*read_loan_book(spark, data_dir))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan count, exposure and portfolio share per status."""
    return portfolio.status_breakdown(read_table(spark, data_dir, "loan_performance"))


def status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, balances and shares for loans with a known status."""
    return portfolio.status_report(read_table(spark, data_dir, "loan_performance"))


def default_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate per stored tier."""
    return portfolio.default_by_tier(_read_funded_applications(spark, data_dir))


def tier_default_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate for the five standard tiers."""
    return portfolio.tier_default_report(_read_funded_applications(spark, data_dir))


def default_by_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate per LTV band, with inclusive lower bounds."""
    return portfolio.default_by_ltv(_read_funded_applications(spark, data_dir))


def ltv_default_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate per LTV band, with inclusive upper bounds."""
    return portfolio.ltv_default_report(_read_funded_applications(spark, data_dir))


def delinquent_loans(
    spark: SparkSession, data_dir: str, min_days: int = DELINQUENT_DAYS
) -> DataFrame:
    """Return delinquent or defaulted loans with the borrower's profile."""
    return portfolio.delinquent_loans(*read_loan_book(spark, data_dir), min_days)


def projected_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project lifetime interest income per tier."""
    return portfolio.projected_interest(_read_funded_applications(spark, data_dir))


def running_funded_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each funded loan with the running total of principal."""
    return portfolio.running_funded_total(*read_loan_book(spark, data_dir))


def above_average_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funded loans whose LTV exceeds the mean LTV of approved applications."""
    return portfolio.above_average_ltv(*read_loan_book(spark, data_dir))


def policy_backtest(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Backtest the policy's limits against historical applications and their outcomes."""
    return risk.policy_backtest(*read_loan_book(spark, data_dir), policy)


def tier_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application, approval, funding and default funnel per tier."""
    return risk.tier_funnel(*read_loan_book(spark, data_dir))


def exposure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exposure and defaults by tier, state and term, with all subtotals."""
    return risk.exposure_cube(*read_loan_book(spark, data_dir))


def vintage_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate defaults and delinquency by funding quarter and tier."""
    return risk.vintage_default_rates(*read_loan_book(spark, data_dir))


def risk_factor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank application features by univariate predictive power for approval and default."""
    return risk.risk_factor_ranking(*read_loan_book(spark, data_dir))


def risk_driver_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval and default odds ratios for credit score, LTV and DTI."""
    return odds.compute_odds_ratios(*read_loan_book(spark, data_dir))


def learned_tier_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five credit score bands that best separate defaults from non-defaults."""
    return tier_cutoffs.learned_tier_cutoffs(*read_loan_book(spark, data_dir))


def implied_loan_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual interest rate implied by each loan's actual payment."""
    return amortization.implied_loan_rate(*read_loan_book(spark, data_dir))


def scheduled_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled interest, principal and balance per calendar month."""
    return amortization.scheduled_cash_flows(*read_loan_book(spark, data_dir))


def monthly_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan count and balance per month and delinquency stage."""
    return servicing.monthly_delinquency(read_table(spark, data_dir, "loan_updates"))


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month transition rates between delinquency stages."""
    return servicing.delinquency_roll_rates(read_table(spark, data_dir, "loan_updates"))


def delinquency_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the portfolio's delinquency stages over the next 24 months."""
    return roll_forward.delinquency_projection(
        read_table(spark, data_dir, "loan_updates")
    )


def balance_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the balance expected to default within a year, per delinquency stage."""
    return roll_forward.balance_at_risk(read_table(spark, data_dir, "loan_updates"))


def loan_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative default and payoff rates by tier and loan age in months."""
    tables = (
        read_table(spark, data_dir, name) for name in ("loan_updates", "applications")
    )
    return survival.loan_survival_curves(*tables)


def loss_severity_by_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss given default, net of recoveries, per LTV band."""
    applications, loans = read_loan_book(spark, data_dir)
    recoveries_df = read_table(spark, data_dir, "loan_recoveries")
    defaulted_df = recoveries.get_defaulted_loans(
        build_loan_positions(loans), recoveries_df
    )
    return recoveries.loss_severity_by_ltv(materialize(defaulted_df), applications)


def portfolio_tail_loss(
    spark: SparkSession, data_dir: str, correlation: float = credit_loss.CORRELATION
) -> DataFrame:
    """Compute value at risk and expected shortfall for open loans under correlated defaults."""
    applications, loans = read_loan_book(spark, data_dir)
    positions_df = materialize(build_loan_positions(loans))
    recovery_rate = recoveries.recovery_rate(
        positions_df, read_table(spark, data_dir, "loan_recoveries")
    )
    return credit_loss.tail_loss(
        add_credit_tiers(positions_df, applications), recovery_rate, correlation
    )


def _read_funded_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return funded_applications(*read_loan_book(spark, data_dir))
