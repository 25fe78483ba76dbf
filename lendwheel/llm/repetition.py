"""Quality rules based on the fraction of a text covered by duplicate n-grams and lines.

Word n-gram hashes are extended incrementally from one length to the next. An n-gram can only repeat
if its first n - 1 words do, so each length checks only the positions that repeated at length n - 1.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwheel.llm.arrays import (
    extend_hashes,
    pack_binary,
    concat_ranges,
    runs,
    splitmix64,
)
from lendwheel.llm.frames import unique_column_name, with_struct_fields
from lendwheel.llm.words import Words
from lendwheel.llm.workers import Columns, make_arrow_udf

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
# Maximum fraction of characters in duplicate n-grams, keyed by n, from Rae et al. (2021).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must satisfy. All limits are inclusive."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_share: float = 0.20
    max_ngram_shares: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)


def apply_repetition_rules(
    df: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Add repetition metrics and pass/fail flags computed over each row's full ``text``.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, word characters and ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in five-word windows that occur more than once, including
      the first occurrence.
    - ``dup_line_share``, ``dup_<n>gram_share``: fraction of ``word_chars`` in lines and n-grams
      that duplicate an earlier one. Overlaps are counted once.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``kept``: ``base_failed`` is false and no fraction exceeds its limit.

    A null or blank text has all metrics set to 0 and is not kept. Rows are processed independently,
    so duplicate rows get identical results.
    """
    rules = rules or RepetitionRules()
    limits = {"dup_line_share": rules.max_line_share}
    limits |= {
        _ngram_share_column_name(size): limit
        for size, limit in rules.max_ngram_shares.items()
    }
    schema = ",".join(
        [f"{name} long" for name in _COUNT_COLUMNS]
        + [f"{name} double" for name in limits]
    )
    compute_metrics = partial(
        _compute_repetition_metrics, sizes=frozenset(rules.max_ngram_shares)
    )
    temp_column = unique_column_name(df, "figures")
    metrics = F.col(temp_column)
    metrics_df = df.withColumn(
        temp_column, make_arrow_udf(df.sparkSession, compute_metrics, schema)("text")
    )

    n_words = metrics.n_words
    n_repeat_words = metrics.n_repeat_words
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    passes_rules = reduce(
        and_, (metrics[name] <= limit for name, limit in limits.items()), ~base_failed
    )
    count_cols, share_cols = (
        [metrics[name].alias(name) for name in names]
        for names in (_COUNT_COLUMNS, limits)
    )
    result = F.struct(
        *count_cols,
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
        *share_cols,
    )
    return with_struct_fields(df, result, metrics_df)


def _ngram_share_column_name(size: int) -> str:
    return f"dup_{size}gram_share"


def _compute_repetition_metrics(texts: pa.Array, sizes: frozenset[int]) -> Columns:
    words = Words(texts)
    word_lengths = pc.utf8_length(words.values.view(pa.large_string())).to_numpy()

    def count_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    def compute_char_fraction(word_indices: np.ndarray) -> np.ndarray:
        return count_per_text(
            words.text_of[word_indices], word_lengths[word_indices]
        ) / word_chars.clip(1)

    word_chars = count_per_text(words.text_of, word_lengths)
    symbol_offsets = np.flatnonzero(_IS_SYMBOL[words.data])
    line_starts, line_word_counts = _find_duplicate_lines(words)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.text_offsets)),
        "n_dup_lines": count_per_text(words.text_of[line_starts]),
        "dup_line_share": compute_char_fraction(
            concat_ranges(line_starts, line_word_counts)
        ),
    }
    for size, starts, seen_before in _find_duplicate_ngrams(
        words, max(sizes | {REPEAT_WINDOW})
    ):
        if size == REPEAT_WINDOW:
            metrics["n_repeat_words"] = count_per_text(
                words.text_of[_covered_word_indices(starts, size)]
            )
        if size in sizes:
            metrics[_ngram_share_column_name(size)] = compute_char_fraction(
                _covered_word_indices(starts[seen_before], size)
            )
    return metrics


def _find_duplicate_ngrams(
    words: Words, max_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n, the starts of n-grams repeated in their text, and a mask of later occurrences."""
    word_hashes = splitmix64(words.text_of << 32 | words.ids())
    text_end = words.first[1:][words.text_of]
    starts = np.arange(len(words))
    hashes = np.zeros(len(words), np.uint64)
    for size in range(1, max_size + 1):
        in_bounds = starts + size <= text_end[starts]
        starts = starts[in_bounds]
        hashes = extend_hashes(hashes[in_bounds], word_hashes[starts + size - 1])
        has_duplicates, seen_before = _duplicate_masks(hashes)
        starts = starts[has_duplicates]
        hashes = hashes[has_duplicates]
        yield size, starts, seen_before[has_duplicates]


def _duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the keys that occur more than once and of those that occurred earlier."""
    order = np.argsort(keys)
    run_starts, run_lengths = runs(keys[order])
    has_duplicates = np.ones(len(keys), bool)
    seen_before = np.ones(len(keys), bool)
    has_duplicates[order[run_starts[run_lengths == 1]]] = False
    seen_before[np.minimum.reduceat(order, run_starts)] = False
    return has_duplicates, seen_before


def _covered_word_indices(starts: np.ndarray, size: int) -> np.ndarray:
    """Return the distinct word indices covered by the n-grams at ascending ``starts``."""
    return concat_ranges(
        starts, np.minimum(np.diff(starts, append=np.iinfo(np.int64).max), size)
    )


def _find_duplicate_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and word count of each line already seen in the same text."""
    lines = pc.split_pattern(pack_binary(words.data, words.text_offsets), b"\n")
    text_indices = lines.value_parent_indices().to_numpy().astype(np.int64)
    sizes = pc.binary_length(lines.values).to_numpy()
    line_ends = np.cumsum(sizes + 1) - text_indices - 1
    start_word, end_word = np.searchsorted(words.starts, [line_ends - sizes, line_ends])
    _, seen_before = _duplicate_masks(
        text_indices << 32 | lines.values.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = seen_before & (end_word > start_word)
    return start_word[is_duplicate], (end_word - start_word)[is_duplicate]
