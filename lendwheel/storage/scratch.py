"""Cache or materialize reused intermediate results in a way that tolerates executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lendwheel.storage.filesystem import Location, join_path, escape_glob

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a subdirectory of the checkpoint directory that is deleted on application exit."""
    scratch_dir = join_path(
        get_checkpoint_dir(spark), f"lendwheel-{purpose}-{uuid.uuid4().hex}"
    )
    Location(spark, scratch_dir).create_until_exit()
    return scratch_dir


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the rows to a scratch table and read them back to truncate their lineage."""
    spark = rows.sparkSession
    path = join_path(create_scratch_dir(spark, "stage"), "rows")
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
