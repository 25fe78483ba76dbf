"""Readers that load the input tables and enforce their declared schemas."""

from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lendwheel.sources.schemas import SCHEMAS
from lendwheel.storage.files import FILE_FORMATS, read_files
from lendwheel.storage.filesystem import Location, join_path, escape_glob

LOAN_BOOK_TABLES = ("applications", "loan_performance")


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns declared in its schema."""


class TableFiles(NamedTuple):
    """Location, glob pattern and file format of a table in a data directory."""

    location: Location
    pattern: str
    file_format: str


def table_path(data_dir: str, table_name: str, file_format: str = "parquet") -> str:
    """Return the path ``<data_dir>/<table_name>.<file_format>``, which is a file or a directory."""
    return join_path(data_dir, f"{table_name}.{file_format}")


def find_table(spark: SparkSession, data_dir: str, table_name: str) -> TableFiles:
    """Locate a table's files, using the first of ``FILE_FORMATS`` that exists in ``data_dir``."""
    for file_format in FILE_FORMATS:
        path = table_path(data_dir, table_name, file_format)
        if (location := Location(spark, path)).exists():
            return TableFiles(location, escape_glob(path), file_format)
    raise FileNotFoundError(f"there is no table {table_name} in {data_dir}")


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select and cast the table's declared columns. Raise ``MissingColumnsError`` if any is absent.

    Passing the schema to the Parquet reader instead would fill missing columns with nulls,
    producing plausible but incorrect reports.
    """
    schema = SCHEMAS[table_name]
    if missing := [column for column in schema.names if column not in df.columns]:
        raise MissingColumnsError(f"{table_name} lacks {', '.join(missing)}")
    types = {field.name: field.dataType.simpleString() for field in schema}
    return df.selectExpr(
        *(f"CAST({column} AS {types[column]}) AS {column}" for column in types)
    )


def load_table(
    spark: SparkSession, table_name: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table from the Parquet, CSV or JSON files at a path or glob pattern."""
    return conform_to_schema(
        read_raw_table(spark, table_name, path, file_format), table_name
    )


def read_raw_table(
    spark: SparkSession, table_name: str, path: str, file_format: str
) -> DataFrame:
    """Read the columns present in the files, in any order.

    JSON is read with the declared schema because it has no header and omits null fields.
    """
    return read_files(
        spark,
        SCHEMAS[table_name] if file_format == "json" else None,
        [path],
        file_format,
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data directory."""
    files = find_table(spark, data_dir, table_name)
    return load_table(spark, table_name, files.pattern, files.file_format)


def read_loan_book(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the applications and the funded loans."""
    applications, loans = (
        read_table(spark, data_dir, table_name) for table_name in LOAN_BOOK_TABLES
    )
    return applications, loans


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register a temp view for each table in ``data_dir``, plus ``sales`` as an orders alias."""
    for view_name, table_name in (
        {name: name for name in SCHEMAS} | {"sales": "bike_orders"}
    ).items():
        with suppress(FileNotFoundError):
            read_table(spark, data_dir, table_name).createOrReplaceTempView(view_name)
