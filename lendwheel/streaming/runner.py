"""Read an input table as a stream and pass its micro-batches to a handler."""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendwheel.sources.schemas import SCHEMAS
from lendwheel.sources.tables import read_raw_table, conform_to_schema, find_table
from lendwheel.storage.files import get_read_options
from lendwheel.storage.filesystem import join_path

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Pacing:
    """Micro-batch size limits and trigger interval for a stream.

    If set, ``max_files`` overrides ``max_bytes``. With an ``interval`` such as ``"5 minutes"``,
    the job keeps running and polls for new files at that interval.
    """

    max_bytes: int = 256 * 2**30
    max_files: int | None = None
    interval: str | None = None


DEFAULT_TRIGGER_CONFIG = Pacing()


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, trigger_config: Pacing
) -> DataFrame:
    """Read the named table's files as a stream, conformed to its declared schema."""
    location, path, file_format = find_table(spark, data_dir, name)
    has_files = any(not entry.startswith(("_", ".")) for entry in location.entries())
    schema = (
        read_raw_table(spark, name, path, file_format).schema
        if has_files
        else SCHEMAS[name]
    )
    if location.is_file():
        # The file source requires a directory or glob, so turn a single file's path into a glob.
        path = re.sub(r".$", r"[\g<0>]", path)
    rate_limit_options = (
        {"maxFilesPerTrigger": trigger_config.max_files}
        if trigger_config.max_files
        else {"maxBytesPerTrigger": trigger_config.max_bytes}
    )
    # By default, the source ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).options(
        **rate_limit_options, maxFileAge="36500d"
    )
    return conform_to_schema(
        reader.load(path, file_format, **get_read_options(spark, [path], file_format)),
        name,
    )


def run_stream(
    stream_df: DataFrame,
    output_dir: str,
    name: str,
    trigger_config: Pacing,
    batch_handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each micro-batch and its label, resuming from the checkpoint.

    An interrupted batch is replayed with the same label, which the handler should pass to its
    writes to make them idempotent. The checkpoint is in ``<name>_checkpoint``, next to the tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, f"{query_id}-{batch_id}")
        _log.info("%s has handled batch %d", name, batch_id)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", join_path(output_dir, f"{name}_checkpoint"))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
