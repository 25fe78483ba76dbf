"""Readers for the tables and exports that jobs write to an output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwheel.jobs.merging import loan_snapshot, order_book
from lendwheel.sources.schemas import ORDERS_SCHEMA
from lendwheel.storage.exports import read_export, list_superseded_exports
from lendwheel.storage.files import FILE_FORMATS
from lendwheel.storage.filesystem import Location
from lendwheel.storage.stored import StoredTable
from lendwheel.streaming.servicing import watchlist
from lendwheel.streaming.underwriting import live_decisions

# These tables retain old row versions until compaction, so reads must deduplicate by key.
_KEYED_TABLES = {
    "order_book": order_book,
    "loan_snapshot": loan_snapshot,
    "live_decisions": live_decisions,
    "watchlist": watchlist,
}
_EXPORT_FORMATS = {f"orders_{file_format}": file_format for file_format in FILE_FORMATS}


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the current rows of the named table, as of its last committed write."""
    if name in _EXPORT_FORMATS:
        return read_export(
            spark, output_dir, name, ORDERS_SCHEMA, _EXPORT_FORMATS[name]
        )
    if not StoredTable(spark, output_dir, name).exists():
        raise FileNotFoundError(f"there is no table {name} in {output_dir}")
    if name in _KEYED_TABLES:
        return _KEYED_TABLES[name](spark, output_dir).read()
    return StoredTable(spark, output_dir, name).read()


def find_memo(
    spark: SparkSession, output_dir: str, request_id: int, table: str = "credit_memos"
) -> str | None:
    """Return a request's memo from ``credit_memos`` or ``review_memos``, or ``None`` if not found."""
    row = (
        read_output(spark, output_dir, table)
        .filter(F.col("request_id") == request_id)
        .first()
    )
    return row.memo if row else None


def list_superseded_folders(spark: SparkSession, output_dir: str) -> list[str]:
    """List all superseded and abandoned write directories, which a retention policy may delete."""
    names = sorted(Location(spark, output_dir).entries())
    superseded_paths = [
        path
        for name in names
        for path in StoredTable(spark, output_dir, name).superseded()
    ]
    return superseded_paths + list_superseded_exports(spark, output_dir)
