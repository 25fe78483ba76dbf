"""Export data as plain directories of files that any tool can read without this library."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendwheel.storage.files import COMPLETION_MARKER, read_files, write_files
from lendwheel.storage.filesystem import Location, join_path, escape_glob

# Readers skip directories whose names start with an underscore.
_INCOMING, _REPLACED = "_incoming", "_replaced"


def export(
    rows: DataFrame, output_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite the export directory ``name`` with the rows and return them as read back.

    Data is written to a staging directory and moved into place once complete. The previous export
    is archived under ``_replaced``. An existing directory that is not an export is never modified.
    """
    spark = rows.sparkSession
    target_dir = join_path(output_dir, name)
    previous_export = Location(spark, target_dir)
    version = f"{name}-{uuid.uuid4().hex[:12]}"
    if previous_export.exists() and not previous_export.holds(COMPLETION_MARKER):
        raise FileExistsError(f"{target_dir} exists and is no export")
    staging_dir = join_path(output_dir, join_path(_INCOMING, version))
    write_files(rows, staging_dir, file_format)
    if previous_export.exists():
        previous_export.move_to(join_path(output_dir, join_path(_REPLACED, version)))
    Location(spark, staging_dir).move_to(target_dir)
    return read_export(spark, output_dir, name, rows.schema, file_format)


def read_export(
    spark: SparkSession,
    output_dir: str,
    name: str,
    schema: StructType | None,
    file_format: str,
) -> DataFrame:
    """Read a completed export."""
    export_dir = join_path(output_dir, name)
    if not Location(spark, export_dir).holds(COMPLETION_MARKER):
        raise FileNotFoundError(f"there is no table {name} in {output_dir}")
    return read_files(spark, schema, [escape_glob(export_dir)], file_format)


def list_superseded_exports(spark: SparkSession, output_dir: str) -> list[str]:
    """List the directories of previous exports, which a retention policy can safely delete."""
    archive_dir = join_path(output_dir, _REPLACED)
    return [
        join_path(archive_dir, name)
        for name in sorted(Location(spark, archive_dir).entries())
    ]
