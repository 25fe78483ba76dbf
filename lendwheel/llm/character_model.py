"""A character trigram model of word spelling, trained on a whole corpus."""

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from lendwheel.llm.arrays import to_code_points, strings
from lendwheel.llm.workers import Batches, Columns, limit_batch_bytes, map_batches

# Symbol 0 is a word boundary and 1 to 26 are a to z. All other letters are hashed into the
# remaining symbols, which keeps the model size fixed.
NUM_SYMBOLS = 64
BOUNDARY_SYMBOL = 0
_NUM_LATIN_SYMBOLS = 27
_LOWER_ORDER_WEIGHT = 0.1


def train_character_model(documents: DataFrame) -> np.ndarray:
    """Train a character trigram model on the ``text`` column.

    ``model[a, b, c]`` is the negative log probability, in nats, of symbol c following a and b. The
    context resets to two boundary symbols at the start of each word. Only partial counts are
    shuffled, never the text.
    """
    partial_counts = map_batches(
        documents.select("text"), _count_trigrams, "gram int, count long"
    )
    totals = partial_counts.groupBy("gram").sum("count").toArrow()
    counts = np.zeros((NUM_SYMBOLS,) * 3)
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()

    probs = np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS)
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        smoothed = (ngram_counts + probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + 1
        )
        probs = (1 - _LOWER_ORDER_WEIGHT) * smoothed + _LOWER_ORDER_WEIGHT * probs
    return -np.log(probs).astype(np.float32)


def to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map lowercase code points to model symbols."""
    return _build_symbol_table().take(code_points, mode="clip")


@cache
def _build_symbol_table() -> np.ndarray:
    codes = np.arange(2**16)
    is_letter = [
        unicodedata.category(chr(code))[0] in "LM" for code in range(len(codes))
    ]
    table = np.where(
        is_letter,
        _NUM_LATIN_SYMBOLS + codes % (NUM_SYMBOLS - _NUM_LATIN_SYMBOLS),
        BOUNDARY_SYMBOL,
    ).astype(np.uint8)
    table[ord("a") : ord("z") + 1] = np.arange(1, _NUM_LATIN_SYMBOLS)
    return table


def _count_trigrams(batches: Batches) -> Iterator[Columns]:
    counts = np.zeros((NUM_SYMBOLS,) * 3, np.int64)
    for batch in limit_batch_bytes(batches, "text"):
        text = " ".join([" ", *strings(batch["text"]), ""]).lower()
        symbols = to_symbols(to_code_points(text)).astype(np.int32)
        trigrams = (symbols[:-2] * NUM_SYMBOLS + symbols[1:-1]) * NUM_SYMBOLS + symbols[
            2:
        ]
        counts += np.bincount(trigrams, minlength=counts.size).reshape(counts.shape)
    first_letter_counts = counts[:, BOUNDARY_SYMBOL].sum(axis=0)
    counts[:, BOUNDARY_SYMBOL] = first_letter_counts[BOUNDARY_SYMBOL] = 0
    counts[BOUNDARY_SYMBOL, BOUNDARY_SYMBOL] = first_letter_counts
    yield {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
