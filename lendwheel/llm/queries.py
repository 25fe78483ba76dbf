"""Queries that run the corpus operators with production settings on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwheel.functions.columns import is_true
from lendwheel.llm.bpe import encode_and_decode
from lendwheel.llm.chat import format_conversations
from lendwheel.llm.hamming_search import find_nearest_neighbors, binary_quantize
from lendwheel.llm.html_extraction import extract_main_text
from lendwheel.llm.line_dedup import drop_repeated_lines
from lendwheel.llm.packing import pack_chunks
from lendwheel.llm.pieces import tokenize_and_chunk
from lendwheel.llm.repetition import apply_repetition_rules
from lendwheel.llm.simhash import simhash_groups
from lendwheel.llm.substring_dedup import drop_repeated_passages
from lendwheel.llm.toxicity import (
    TOXICITY_THRESHOLD,
    train_toxicity_model,
    score_toxicity,
)
from lendwheel.llm.words import normalize_whitespace
from lendwheel.sources.tables import table_path
from lendwheel.storage.filesystem import escape_glob

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
NUM_NEIGHBORS = 10
QUERY_STRIDE = 50


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a data directory."""
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of every document chunk."""
    return build_packing_manifest(_read_texts(spark, data_dir), tokenizer_dir)


def build_packing_manifest(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Chunk and pack the documents, replacing each chunk's token ids with a checksum."""
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, PACKING_TOKENIZER_FILE)
    chunks_df = tokenize_and_chunk(
        documents_df, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, by_word=True
    )
    return pack_chunks(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    ranks_path = _resolve_tokenizer_path(tokenizer_dir, BPE_RANKS_FILE)
    return encode_and_decode(_read_texts(spark, data_dir), ranks_path).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored_df = with_toxicity(_read_texts(spark, data_dir), data_dir)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def with_toxicity(documents_df: DataFrame, data_dir: str) -> DataFrame:
    """Add ``score`` from a model trained on the labels table, holding out 25% for evaluation."""
    train_labels_df = read_corpus_table(
        documents_df.sparkSession, data_dir, "labels"
    ).filter(~_is_held_out())
    return score_toxicity(
        documents_df, train_toxicity_model(documents_df, train_labels_df)
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return apply_repetition_rules(_read_texts(spark, data_dir)).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate cluster."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return simhash_groups(_read_texts(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 50th embedding by Hamming distance on sign bits."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    codes_df = embeddings_df.select(
        "vec_id", binary_quantize("embedding").alias("code")
    )
    return find_nearest_neighbors(
        codes_df.filter(F.col("vec_id") % QUERY_STRIDE == 0), codes_df, NUM_NEIGHBORS
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return drop_repeated_lines(_read_texts(spark, data_dir))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents; checksum the rest."""
    checksum = F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    deduplicated_df = drop_repeated_passages(_read_texts(spark, data_dir))
    return deduplicated_df.select("doc_id", "n_words", "n_removed", checksum)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as training text, repairing its roles."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def _is_held_out() -> Column:
    return is_true(F.crc32(F.col("doc_id").cast("string")) % 4 == 2)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _resolve_tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
