"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwheel.functions.columns import ColumnOrName
from lendwheel.session import session_settings, get_shuffle_partitions
from lendwheel.storage.scratch import materialize

DOCUMENT_KEY_COLUMNS = ("nameless", "doc_id", "version")
_STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def staged(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _STAGING_SETTINGS):
        return materialize(df)


def repartition_and_sort(df: DataFrame, key: str, *sort_cols: str) -> DataFrame:
    """Repartition by ``key`` and sort each partition by ``key``, then ``sort_cols``."""
    return df.repartition(key).sortWithinPartitions(key, *sort_cols)


def with_struct_fields(
    df: DataFrame, struct_col: Column, source_df: DataFrame | None = None
) -> DataFrame:
    """Append the fields of ``struct_col`` to ``df``, replacing columns with the same name.

    ``source_df`` is ``df`` plus any extra columns that the struct references, as returned by
    ``left_join_value``.
    """
    source_df = df if source_df is None else source_df
    name = unique_column_name(source_df, "result")
    with_struct_df = source_df.withColumn(name, struct_col)
    field_names = {
        field.lower() for field in with_struct_df.schema[name].dataType.names
    }
    passthrough_cols = (
        _quote_identifier(column)
        for column in df.columns
        if column.lower() not in field_names
    )
    return with_struct_df.select(*passthrough_cols, f"{name}.*")


def apply_preserving_columns(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters documents or edits ``text``, preserving the input columns."""
    other_cols = [
        _quote_identifier(name)
        for name in documents.columns
        if name not in ("doc_id", "text")
    ]
    result_df = transform(
        documents.select(
            "doc_id", "text", F.struct("doc_id", *other_cols).alias("carried")
        )
    )
    return result_df.select("text", "carried.*").select(
        *map(_quote_identifier, documents.columns)
    )


def left_join_value(
    df: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, Column]:
    """Left-join ``lookup_df``, renaming its columns to avoid collisions with those of ``df``.

    ``lookup_df`` has two columns: a unique join key matching ``key``, and a value. Returns the
    joined DataFrame and the value column, which is null for unmatched rows.
    """
    key_name = unique_column_name(df, "key")
    value_name = unique_column_name(df, "facts")
    # Avoid a broadcast join: the lookup grows with the corpus and is far larger than its file size.
    renamed_df = lookup_df.toDF(key_name, value_name).hint("merge")
    return df.join(renamed_df, key == F.col(key_name), "left"), F.col(value_name)


def document_key() -> Column:
    """Return a key that identifies and orders documents, even if an id is null or has several texts."""
    doc_id = F.col("doc_id").cast("long")
    fields = {
        "nameless": doc_id.isNull(),
        "doc_id": doc_id,
        "version": F.xxhash64("text"),
    }
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``document_key`` fields and the ``text`` column."""
    return documents.select(document_key().alias("key"), "text").select("key.*", "text")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: ColumnOrName
) -> DataFrame:
    """Left-join a lookup table with one row per ``key``, using salting to handle skew in ``df``.

    Rows are salted with a hash of ``spread_by``, and each lookup row is replicated only for the salt
    values that occur. Nothing is broadcast, and a hot key is spread across tasks.
    """
    salt = F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(df.sparkSession)))
    salted_df = df.withColumn("lane", salt)
    salted_lookup_df = salted_df.select(key, "lane").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "lane"], "left").drop("lane")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not already exist in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
