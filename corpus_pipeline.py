"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the document columns
and update ``n_chars`` when ``text`` changes. Null and empty texts get no special handling: they
are scored, treated as duplicates of each other, and packed as a single end-of-sequence token.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwheel.llm.frames import apply_preserving_columns, staged
from lendwheel.llm.line_dedup import drop_repeated_lines
from lendwheel.llm.queries import (
    build_packing_manifest,
    read_corpus_table,
    with_toxicity,
)
from lendwheel.llm.simhash import drop_near_duplicates
from lendwheel.llm.substring_dedup import drop_repeated_passages
from lendwheel.llm.toxicity import TOXICITY_THRESHOLD
from lendwheel.llm.words import has_word
from lendwheel.relational.rows import filter_without_pushdown


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return apply_preserving_columns(
        docs,
        lambda df: with_toxicity(df, sf_dir).filter(
            F.col("score") < TOXICITY_THRESHOLD
        ),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each set of near-duplicate lines, dropping documents this leaves empty."""
    return _apply_text_transform(docs, drop_repeated_lines)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, dropping documents this leaves empty."""
    return _apply_text_transform(docs, drop_repeated_passages)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    should_keep = has_word("text") | (F.col("n_removed") == 0)
    result_df = apply_preserving_columns(
        docs, lambda df: filter_without_pushdown(transform(df), should_keep)
    )
    if "n_chars" not in docs.columns:
        return result_df
    return result_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
