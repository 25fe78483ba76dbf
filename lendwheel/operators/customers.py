"""Deduplicate customer spelling variants, which the sales reports count as separate customers.

Two spellings match if name and country are equal after normalising case, whitespace and Unicode
form. Accents and punctuation are significant. Orders are aggregated by spelling first, so only
distinct values are normalised and customers with many orders do not cause skew.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwheel.functions import match_form
from lendwheel.functions.aggregates import total, sum_or_zero
from lendwheel.functions.rounding import round_half_away
from lendwheel.relational.joins import skew_join

# Pickle by value so executors need only Arrow installed, not this package.
cloudpickle.register_pickle_by_value(match_form)

_CUSTOMER_COLUMNS = ("customer_name", "country")


def spellings(orders: DataFrame) -> DataFrame:
    """Aggregate orders by exact ``spelling`` and add a normalised ``match`` key.

    The key is null if the customer name is missing or blank.
    """
    normalise = F.arrow_udf(match_form.match_forms, "string")
    match_key = F.struct(
        *(normalise(f"spelling.{field}").alias(field) for field in _CUSTOMER_COLUMNS)
    )
    return (
        orders.groupBy(F.struct(*_CUSTOMER_COLUMNS).alias("spelling"))
        .agg(
            F.count("*").alias("orders"),
            F.min("order_id").alias("first_order"),
            total("revenue").alias("revenue"),
        )
        .withColumn("match", match_key)
        .withColumn("match", F.when(F.col("match.customer_name") != "", F.col("match")))
    )


def customer_master(spellings_df: DataFrame) -> DataFrame:
    """Deduplicate the ``spellings`` output to one row per customer, keyed by lowest order id.

    The canonical spelling is the one with the most orders, with ties broken by lowest order id.
    """
    canonical_spelling = F.min_by("spelling", F.struct(-F.col("orders"), "first_order"))
    return (
        spellings_df.filter(F.isnotnull("match"))
        .groupBy("match")
        .agg(
            F.min("first_order").alias("customer_key"),
            *(canonical_spelling[field].alias(field) for field in _CUSTOMER_COLUMNS),
            F.count("*").alias("spellings"),
            F.sum("orders").alias("orders"),
            round_half_away(sum_or_zero("revenue"), 2).alias("total_revenue"),
        )
    )


def link_orders_to_customers(orders: DataFrame, spellings_df: DataFrame) -> DataFrame:
    """Map each ``order_id`` to its ``customer_key``, or null if the order has no customer name."""
    customer_keys = customer_master(spellings_df).select("match", "customer_key")
    keys_by_spelling = skew_join(
        spellings_df.select("match", "spelling"), customer_keys, ["match"]
    ).drop("match")
    order_spellings = orders.select(
        "order_id", F.struct(*_CUSTOMER_COLUMNS).alias("spelling")
    )
    return skew_join(order_spellings, keys_by_spelling, ["spelling"], "left").drop(
        "spelling"
    )
