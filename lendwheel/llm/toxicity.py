"""Score texts for toxicity after deobfuscating leetspeak, inserted spaces and repeated letters."""

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwheel.llm.arrays import strings
from lendwheel.llm.character_model import NUM_SYMBOLS, train_character_model
from lendwheel.llm.deobfuscation import Deobfuscator
from lendwheel.llm.frames import staged, with_struct_fields
from lendwheel.llm.stem_classifier import StemClassifier, normalize_words
from lendwheel.llm.workers import Columns, release_memory, make_arrow_udf

TOXICITY_THRESHOLD = 0.3
_OVERSAMPLE_MARGIN = 100


class ToxicityModel(NamedTuple):
    """The character model used for deobfuscation and the classifier that scores its output."""

    spelling: np.ndarray
    classifier: StemClassifier


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 4_000,
    bytes_per_label: int = 16 * 2**20,
) -> ToxicityModel:
    """Train the character model on all documents and the classifier on a labelled sample.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Documents are sampled by id hash, up
    to ``rows_per_label`` documents and ``bytes_per_label`` bytes of text per class.

    Null ids and labels are ignored, and an id with conflicting labels is treated as toxic. Unless
    both classes have examples, the model predicts the smoothed toxic rate for every text, which is
    0.1 when there are no examples at all.
    """
    spelling = train_character_model(documents)
    valid_labels = labels.dropna(subset="toxic").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    num_toxic, num_labelled = doc_labels.agg(F.count_if("toxic"), F.count("*")).first()

    toxic_sample = _bottom_k_sample(
        doc_labels.filter("toxic"), num_toxic, rows_per_label
    )
    clean_sample = _bottom_k_sample(
        doc_labels.filter("NOT toxic"), num_labelled - num_toxic, rows_per_label
    )
    sample_df = _sample_within_byte_limit(
        documents, toxic_sample.union(clean_sample), bytes_per_label
    )
    classifier = StemClassifier.fit(
        *_collect_training_examples(sample_df, spelling),
        (num_toxic + 0.1) / (num_labelled + 1),
    )
    release_memory()
    return ToxicityModel(spelling, classifier)


def deobfuscate_texts(df: DataFrame, spelling: np.ndarray) -> DataFrame:
    """Add a ``restored`` column: the lowercased, deobfuscated ``text``, or empty if it is null."""
    spelling_bc = df.sparkSession.sparkContext.broadcast(spelling.tobytes())

    def deobfuscate_batch(texts: pa.Array) -> Columns:
        return {
            "restored": _get_deobfuscator(spelling_bc.value).restore(strings(texts))
        }

    return with_struct_fields(
        df,
        make_arrow_udf(df.sparkSession, deobfuscate_batch, "restored string")("text"),
    )


def score_toxicity(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column: the probability that the full deobfuscated ``text`` is toxic.

    The score depends only on the text, so identical texts score the same. Null or empty text
    scores the same as text with no predictive words.
    """
    model_bc = df.sparkSession.sparkContext.broadcast(
        (model.spelling.tobytes(), model.classifier)
    )

    def score_batch(texts: pa.Array) -> Columns:
        spelling, classifier = model_bc.value
        restored = _get_deobfuscator(spelling).restore(strings(texts))
        return {"score": classifier.probabilities(normalize_words(restored))}

    return with_struct_fields(
        df, make_arrow_udf(df.sparkSession, score_batch, "score double")("text")
    )


def _bottom_k_sample(doc_labels: DataFrame, num_rows: int, k: int) -> DataFrame:
    """Return the ``k`` rows, out of ``num_rows``, with the smallest id hash (``draw``).

    Rows are pre-filtered to the lowest hashes, a little over twice ``k``, so the input of the task
    that merges the per-partition results does not grow with the number of labels.
    """
    fraction = (2 * k + _OVERSAMPLE_MARGIN) / max(num_rows, 1)
    hashed_df = doc_labels.withColumn("draw", F.xxhash64("doc_id"))
    return (
        hashed_df.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction)
        .orderBy("draw")
        .limit(k)
    )


def _sample_within_byte_limit(
    documents: DataFrame, sampled_labels: DataFrame, max_bytes: int
) -> DataFrame:
    """Limit the sampled documents to ``max_bytes`` per label. Sample size bounds both broadcasts."""
    texts = documents.select(
        "doc_id", "text", F.zeroifnull(F.octet_length("text")).alias("bytes")
    )
    sample_df = staged(texts.join(F.broadcast(sampled_labels), "doc_id"))

    sizes_df = sample_df.groupBy("toxic", "draw").agg(F.sum("bytes").alias("bytes"))
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("draw"))
    within_limit = F.col("bytes") <= max_bytes
    selected_df = (
        sizes_df.filter(within_limit)
        .withColumn("bytes", cumulative_bytes)
        .filter(within_limit)
    )
    return sample_df.join(F.broadcast(selected_df), "draw", "left_semi")


def _collect_training_examples(
    sample_df: DataFrame, spelling: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Collect the sample's deobfuscated, normalized texts and labels in a deterministic order."""
    words_col = make_arrow_udf(
        sample_df.sparkSession, _normalize_batch, "words string"
    )("restored").words
    examples_df = deobfuscate_texts(sample_df, spelling).select(
        "draw", words_col.alias("words"), "toxic"
    )
    sorted_table = examples_df.toArrow().sort_by(
        [("draw", "ascending"), ("words", "ascending")]
    )
    return sorted_table["words"].combine_chunks(), sorted_table["toxic"].to_numpy()


def _normalize_batch(restored: pa.Array) -> Columns:
    return {"words": normalize_words(strings(restored))}


@lru_cache(maxsize=1)
def _get_deobfuscator(spelling: bytes) -> Deobfuscator:
    """Return a deobfuscator cached per worker, so later tasks reuse its decoded fragments."""
    return Deobfuscator(np.frombuffer(spelling, np.float32).reshape((NUM_SYMBOLS,) * 3))
