"""Population drift between current requests and the loan book's historical applications."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwheel.functions.aggregates import percent
from lendwheel.functions.columns import first_match
from lendwheel.operators.portfolio import LTV_EDGES

# Band edges for each feature. Lower edges are inclusive.
BAND_EDGES = {
    "credit_score": (500, 550, 620, 680, 720, 780),
    "annual_income": (30_000, 45_000, 60_000, 80_000, 110_000, 150_000),
    "loan_amount": (10_000, 15_000, 20_000, 30_000, 40_000, 55_000),
    "ltv_ratio": LTV_EDGES,
    "term_months": (48, 60, 72, 84),
}
# Additive smoothing keeps the log ratio finite when a band is empty in one population.
_SMOOTHING = 0.5


def applicant_drift(applications: DataFrame, requests: DataFrame) -> DataFrame:
    """Count past applications and pending requests per feature band, with each feature's ``psi``.

    The population stability index (PSI) is zero for identical distributions. A value above 0.25 is
    commonly taken to mean that models and default rates based on historical data no longer apply.
    Bands are zero-indexed, null values go in a null ``band``, and empty bands are omitted.
    """
    amount = F.col("loan_amount_requested")
    vehicle_value = F.col("vehicle_value")
    request_features = requests.withColumns(
        {
            "loan_amount": amount,
            "ltv_ratio": F.when(vehicle_value > 0, amount / vehicle_value),
        }
    )
    counts = (
        _unpivot_bands(applications, is_past=True)
        .union(_unpivot_bands(request_features, is_past=False))
        .groupBy("position", "band")
        .agg(
            F.count_if("past").alias("applications"),
            F.count_if(~F.col("past")).alias("requests"),
        )
    )

    # Window partitions stay small: each feature has at most one row per band.
    feature_window = Window.partitionBy("position")
    smoothed_counts = (
        F.col(name) + _SMOOTHING for name in ("applications", "requests")
    )
    baseline, current = (
        count / F.sum(count).over(feature_window) for count in smoothed_counts
    )
    edges = F.get(
        F.lit([list(map(float, edges)) for edges in BAND_EDGES.values()]), "position"
    )
    return counts.withColumn(
        "shift", (current - baseline) * F.log(current / baseline)
    ).select(
        F.get(F.lit(list(BAND_EDGES)), "position").alias("figure"),
        "band",
        F.get(edges, F.col("band") - 1).alias("band_low"),
        F.get(edges, "band").alias("band_high"),
        "applications",
        "requests",
        percent("applications", F.sum("applications").over(feature_window)).alias(
            "applications_pct"
        ),
        percent("requests", F.sum("requests").over(feature_window)).alias(
            "requests_pct"
        ),
        F.sum("shift").over(feature_window).alias("psi"),
    )


def _unpivot_bands(df: DataFrame, is_past: bool) -> DataFrame:
    bands = F.array(*map(_band_index, BAND_EDGES))
    return df.select(
        F.lit(is_past).alias("past"), F.posexplode(bands).alias("position", "band")
    )


def _band_index(figure: str) -> Column:
    value, edges = F.col(figure), BAND_EDGES[figure]
    cases = ((value < edge, band) for band, edge in enumerate(edges))
    return first_match([*cases, (value.isNotNull(), len(edges))])
