"""Read and write Parquet, CSV and JSON directories so that values round-trip exactly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FILE_FORMATS = ("parquet", "csv", "json")
COMPLETION_MARKER = "_SUCCESS"
# Set to false if no CSV value contains a line break, so large files can be split across tasks.
CSV_LINE_BREAKS_CONFIG_KEY = "spark.lendwheel.csv.lineBreaks"

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable (one task reads each file), so keep them small.
_CSV_ROWS_PER_FILE = 500_000


def write_files(rows: DataFrame, folder: str, file_format: str = "parquet") -> None:
    """Write the rows, then a completion marker, to a directory that must not already exist."""
    writer = rows.write.format(_validate_file_format(file_format))
    if file_format == "csv":
        writer = writer.options(
            **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_CSV_ROWS_PER_FILE
        )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(folder)


def read_files(
    spark: SparkSession,
    schema: StructType | None,
    paths: list[str],
    file_format: str = "parquet",
) -> DataFrame:
    """Read files with the given schema, failing on any record or CSV header that does not match."""
    options = get_read_options(spark, paths, _validate_file_format(file_format))
    return spark.read.load(paths, file_format, schema, **options)


def get_read_options(
    spark: SparkSession, paths: list[str], file_format: str
) -> dict[str, object]:
    """Return the reader options for a batch or streaming read of these files."""
    if file_format != "csv":
        return {"mode": "FAILFAST"}
    # Nulls are written as empty fields and empty strings as quoted empty fields. Spark can only
    # distinguish them on read if nullValue is a sentinel that never appears in the data.
    options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    }
    if spark.conf.get(CSV_LINE_BREAKS_CONFIG_KEY, "true").lower() != "false":
        options |= {"multiLine": True, "lineSep": _detect_line_separator(spark, paths)}
    return _CSV_OPTIONS | options


def _detect_line_separator(spark: SparkSession, paths: list[str]) -> str:
    """Return the first header's line ending. Spark's auto-detection alters line breaks in values."""
    header = spark.read.text(paths, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def _validate_file_format(file_format: str) -> str:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"unknown file format {file_format!r}; use one of {FILE_FORMATS}"
        )
    return file_format
