"""Job that builds the customer master table from orders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwheel.operators import customers
from lendwheel.sources.tables import read_table
from lendwheel.storage.scratch import cached, materialize, create_scratch_dir
from lendwheel.storage.stored import StoredTable


def build_customer_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate customer name variants into ``customers`` and link orders to each customer.

    ``customer_orders`` maps orders to customers, and ``nameless_orders`` lists unmatched orders.
    """
    output_table = partial(
        StoredTable, spark, output_dir or create_scratch_dir(spark, "customers")
    )
    orders = read_table(spark, data_dir, "bike_orders")
    name_variants = materialize(customers.spellings(orders))
    with cached(customers.link_orders_to_customers(orders, name_variants)) as links:
        output_table("customer_orders").replace(
            links.filter(F.isnotnull("customer_key"))
        )
        output_table("nameless_orders").replace(
            links.filter(F.isnull("customer_key")).select("order_id")
        )
    return output_table("customers").replace(
        customers.customer_master(name_variants).drop("match")
    )
