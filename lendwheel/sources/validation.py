"""Split parsed lines or messages into valid and invalid records using the ``fault`` column."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendwheel.storage.scratch import cached


@contextmanager
def separated(
    parsed: DataFrame, raw_schema: StructType
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid records with parsed types, and the invalid raw records with a ``reason``.

    The input is cached inside the block, so the parser runs once for both DataFrames. The raw text
    (the last column of ``raw_schema``) is retained only for invalid records.
    """
    raw_text_col = raw_schema.names[-1]
    is_invalid = F.isnotnull("fault")
    with cached(
        parsed.withColumn(raw_text_col, F.when(is_invalid, F.col(raw_text_col)))
    ) as cached_df:
        yield (
            cached_df.filter(~is_invalid).drop(raw_text_col, "fault"),
            cached_df.filter(is_invalid).select(
                *raw_schema.names, F.col("fault").alias("reason")
            ),
        )
