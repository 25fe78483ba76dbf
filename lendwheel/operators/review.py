"""Manual review of requests that were declined or received a reduced offer.

Invalid requests and unconditional approvals are never reviewed, even after a prior repossession.
Conditions on null values are treated as false, and zero savings or job tenure counts as missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwheel.functions.aggregates import sum_or_zero
from lendwheel.functions.columns import first_match, is_true
from lendwheel.operators.underwriting import CONDITIONAL_APPROVE, DECLINE
from lendwheel.policy import DEFAULT_INCOME_TYPE, STANDARD_POLICY, ReviewRules
from lendwheel.relational.rows import filter_without_pushdown

# Income types that count as a strength and a concern, respectively.
WAGE_INCOME = "W2"
SELF_EMPLOYED_INCOME = "Self-Employed"

REVIEW_COLUMNS = ("strengths", "concerns", "checklist", "scorecard", "recommendation")


def needs_review() -> Column:
    return F.col("decision").isin(DECLINE, CONDITIONAL_APPROVE)


def income_type() -> Column:
    """Return the stated income type, falling back to the default when null."""
    return F.coalesce("income_type", F.lit(DEFAULT_INCOME_TYPE))


def review_queue(
    decisions: DataFrame, rules: ReviewRules = STANDARD_POLICY.review
) -> DataFrame:
    """Filter to the decisions that need review and add the analyst's review columns.

    Adds ``strengths`` and ``concerns`` (ordered arrays of codes), ``checklist`` (an array of
    item/done structs), ``scorecard`` (strengths minus weighted concerns) and ``recommendation``.
    """
    scorecard = F.col("scorecard")
    recommendation = first_match(
        [
            (F.col("previous_repo"), "DECLINE_REPO"),
            (F.col("credit_score") < rules.min_override_score, "DECLINE_SCORE"),
            (scorecard >= rules.approve_scorecard, "APPROVE_WITH_CONDITIONS"),
            (scorecard >= rules.counter_scorecard, "COUNTER_OFFER"),
        ],
        "DECLINE_RISK",
    )
    weighted_score = F.size("strengths") - F.size("concerns") * float(
        rules.concern_weight
    )
    return (
        filter_without_pushdown(decisions, needs_review())
        .withColumns(
            {"strengths": _strength_codes(rules), "concerns": _concern_codes(rules)}
        )
        .withColumns({"checklist": _checklist_items(), "scorecard": weighted_score})
        .withColumn("recommendation", recommendation)
    )


def review_factors(queue: DataFrame) -> DataFrame:
    """Explode strengths and concerns to one row per request and factor, numbered from 1 per kind."""
    factors_by_kind = F.create_map(
        F.lit("STRENGTH"), "strengths", F.lit("CONCERN"), "concerns"
    )
    return (
        queue.select("request_id", F.explode(factors_by_kind).alias("kind", "factors"))
        .select(
            "request_id", "kind", F.posexplode("factors").alias("position", "factor")
        )
        .withColumn("position", F.col("position") + 1)
    )


def review_checklist(queue: DataFrame) -> DataFrame:
    """Explode the checklist to one row per request and verification item, numbered from 1."""
    return queue.select(
        "request_id", F.posexplode_outer("checklist").alias("at", "entry")
    ).select(
        "request_id", (F.col("at") + 1).alias("position"), "entry.item", "entry.done"
    )


def build_review_recommendations(decisions: DataFrame, queue: DataFrame) -> DataFrame:
    """Return every decision with its factor counts, scorecard and recommendation (null if unreviewed)."""
    reviewed = queue.select(
        "request_id",
        "decision",
        F.size("strengths").alias("strengths"),
        F.size("concerns").alias("concerns"),
        "scorecard",
        "recommendation",
    )
    unreviewed = filter_without_pushdown(decisions, ~needs_review()).select(
        "request_id", "decision"
    )
    return reviewed.unionByName(unreviewed, allowMissingColumns=True)


def review_workload(queue: DataFrame) -> DataFrame:
    """Aggregate the queue by automated decision and recommendation, to show what review would change."""
    return queue.groupBy("decision", "recommendation").agg(
        F.count("*").alias("requests"),
        sum_or_zero("loan_amount_requested").alias("requested_amount"),
        F.avg("scorecard").alias("avg_scorecard"),
    )


def _strength_codes(rules: ReviewRules) -> Column:
    tenure = F.col("months_at_job")
    savings = F.col("savings_balance")
    required_reserves = F.col("loan_amount_requested") * rules.savings_share
    return _compact_codes(
        F.when(F.col("credit_score") >= rules.workable_score, "WORKABLE_SCORE"),
        F.when(tenure >= rules.stable_job_months, "STABLE_JOB").when(
            tenure >= rules.adequate_job_months, "ADEQUATE_JOB"
        ),
        F.when((savings != 0) & (savings >= required_reserves), "SAVINGS"),
        F.when(F.col("co_applicant_score") >= rules.co_applicant_score, "CO_APPLICANT"),
        F.when(income_type() == WAGE_INCOME, "W2_INCOME"),
        F.when(F.col("exact_ltv") <= rules.manageable_ltv, "MANAGEABLE_LTV"),
    )


def _concern_codes(rules: ReviewRules) -> Column:
    tenure = F.col("months_at_job")
    dti = F.col("back_end_dti")
    return _compact_codes(
        F.when(F.col("credit_score") < rules.low_score, "LOW_SCORE"),
        F.when(F.col("previous_repo"), "PRIOR_REPO"),
        F.when(dti > rules.elevated_dti, "ELEVATED_DTI").when(
            dti > rules.borderline_dti, "BORDERLINE_DTI"
        ),
        F.when(income_type() == SELF_EMPLOYED_INCOME, "SELF_EMPLOYED"),
        F.when((tenure != 0) & (tenure < rules.new_job_months), "NEW_JOB"),
        F.when(F.col("exact_ltv") > rules.high_ltv, "HIGH_LTV"),
    )


def _checklist_items() -> Column:
    always_done = F.lit(True)
    done_by_item = {
        "PROOF_OF_PAY": always_done,
        "CREDIT_REPORT": always_done,
        "REPO_CONFIRMED": is_true(F.col("previous_repo")),
        "CO_APPLICANT": F.isnotnull("co_applicant_score"),
        "JOB_TENURE": F.isnotnull("months_at_job"),
        "INCOME_TYPE": always_done,
    }
    items = (
        F.struct(F.lit(item).alias("item"), done_by_item[item].alias("done"))
        for item in done_by_item
    )
    return F.array(*items)


def _compact_codes(*codes: Column) -> Column:
    return F.array_compact(F.array(*codes))
