"""Recoveries and loss severity on defaulted loans.

Loans are aggregated to one row per ``loan_id`` by ``loan_book.build_loan_positions``.
Recovery entries are deduplicated, and a negative amount is a reversal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwheel.functions.aggregates import total
from lendwheel.functions.columns import first_match
from lendwheel.functions.rounding import round_half_away
from lendwheel.operators.loan_book import APPLICATION_JOIN_KEY
from lendwheel.operators.portfolio import LTV_LABELS, ltv_band
from lendwheel.relational.boxplot import compute_boxplot_stats
from lendwheel.relational.joins import HotKeys, skew_join
from lendwheel.relational.ordered import add_running_totals
from lendwheel.storage.scratch import materialize

POSTED = "POSTED"
_MISSING_LTV_BAND = "none"


def get_defaulted_loans(positions: DataFrame, recoveries: DataFrame) -> DataFrame:
    """Return defaulted loans with a positive balance, with ``recovered`` clamped to [0, balance]."""
    recovery_totals = (
        _entries(recoveries).groupBy("loan_id").agg(total("amount").alias("recovered"))
    )
    return (
        positions.filter("defaulted AND balance > 0")
        .join(recovery_totals, "loan_id", "left")
        .withColumn(
            "recovered", F.least(F.greatest("recovered", F.lit(0.0)), "balance")
        )
    )


def recovery_rate(positions: DataFrame, recoveries: DataFrame) -> float:
    """Return the recovered fraction of the total defaulted balance, or 0 if there is none."""
    rate = F.try_divide(total("recovered"), total("balance"))
    return (
        get_defaulted_loans(positions, recoveries)
        .agg(F.nanvl(rate, F.lit(0.0)))
        .first()[0]
        or 0.0
    )


def loss_severity_by_ltv(
    defaulted_loans: DataFrame, applications: DataFrame
) -> DataFrame:
    """Compute the percentage lost on ``get_defaulted_loans`` rows, per LTV band.

    Severity is reported both on the band's total balance and as the exact median over its loans.
    Loans are banded by their application's maximum LTV; those without an LTV form the null band.
    """
    max_ltvs = applications.groupBy(*APPLICATION_JOIN_KEY).agg(
        F.max("ltv_ratio").alias("ltv_ratio")
    )
    band = (
        F.when(F.isnull("ltv_ratio"), _MISSING_LTV_BAND)
        .otherwise(ltv_band())
        .alias("band")
    )
    loans = materialize(
        skew_join(defaulted_loans, max_ltvs, APPLICATION_JOIN_KEY, "left").select(
            band, "balance", "recovered"
        )
    )

    severity = 100 * (1 - F.col("recovered") / F.col("balance"))
    bands = [*LTV_LABELS, _MISSING_LTV_BAND]
    severity_stats = compute_boxplot_stats(
        loans.withColumn("severity", severity), "band", bands, "severity"
    )
    band_totals = loans.groupBy("band").agg(
        *(total(name).alias(name) for name in ("balance", "recovered"))
    )
    return band_totals.join(F.broadcast(severity_stats), "band").select(
        F.nullif("band", F.lit(_MISSING_LTV_BAND)).alias("ltv_bucket"),
        F.col("count").alias("defaults"),
        F.col("balance").alias("defaulted_balance"),
        "recovered",
        severity.alias("severity_pct"),
        F.col("median").alias("median_severity_pct"),
    )


def validate_recovery_entries(recoveries: DataFrame, positions: DataFrame) -> DataFrame:
    """Round each distinct entry to cents, and add its loan's ``debt`` and a validation ``outcome``.

    The outcome is ``POSTED`` or a rejection reason: ``INCOMPLETE``, ``UNKNOWN_LOAN`` or
    ``NOT_DEFAULTED``.
    """
    outcome = first_match(
        [
            (F.isnull("loan_id") | F.isnull("amount"), "INCOMPLETE"),
            (F.isnull("defaulted"), "UNKNOWN_LOAN"),
            (~F.col("defaulted"), "NOT_DEFAULTED"),
        ],
        POSTED,
    )
    entries = _entries(recoveries).withColumn("amount", F.round("amount", 2))
    debts = positions.select("loan_id", "defaulted", _debt())
    hot_keys = HotKeys.of(recoveries, ["loan_id"])
    joined = skew_join(entries, debts, ["loan_id"], "left", hot_keys)
    return joined.select(*entries.columns, outcome.alias("outcome"), "debt")


def build_recovery_ledger(validated_entries: DataFrame) -> DataFrame:
    """Return posted entries with each loan's running recovery, amount owed and surplus, by date."""
    posted_entries = validated_entries.filter(F.col("outcome") == POSTED)
    sort_keys = [F.unix_date("recovery_date"), "recovery_id"]
    running_totals = add_running_totals(
        posted_entries, sort_keys, within="loan_id", sums={"received": "amount"}
    )
    return running_totals.withColumns(
        _recovery_balance_columns(F.col("received"))
    ).drop("debt", "received")


def compute_outstanding_balances(positions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute every defaulted loan's balances after applying its ``ledger`` entries, if any."""
    recovery_totals = ledger.groupBy("loan_id").agg(total("amount").alias("received"))
    debts = positions.filter("defaulted").select("loan_id", _debt())
    joined = debts.join(recovery_totals, "loan_id", "left")
    return joined.withColumns(_recovery_balance_columns(F.zeroifnull("received"))).drop(
        "received"
    )


def _entries(recoveries: DataFrame) -> DataFrame:
    return recoveries.select(
        "recovery_id", "loan_id", "recovery_date", "amount"
    ).distinct()


def _debt() -> Column:
    return F.round(F.greatest("balance", F.lit(0.0)), 2).alias("debt")


def _recovery_balance_columns(received: Column) -> dict[str, Column]:
    amounts = {
        "recovered_to_date": received,
        "still_owed": F.greatest(F.col("debt") - received, F.lit(0.0)),
        "surplus": F.greatest(received - F.col("debt"), F.lit(0.0)),
    }
    return {name: round_half_away(amount, 2) for name, amount in amounts.items()}
