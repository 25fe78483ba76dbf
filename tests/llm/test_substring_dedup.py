import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from lendwheel.llm import queries
from lendwheel.llm.substring_dedup import drop_repeated_passages
from lendwheel.llm.super_kmers import Minimisers, hash_phrases
from lendwheel.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sort_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import settings


def reference_substring_dedup(rows, width):
    """Yield each row's ID, word count, removed count and kept words by indexing every window."""
    tokenized = [
        (doc_id, math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, words in sorted(tokenized, key=lambda doc: doc[1]):
        for i in range(len(words) - width + 1):
            min_rank_by_window.setdefault(" ".join(words[i : i + width]), rank)
    for doc_id, rank, words in tokenized:
        removed_positions = set()
        for i in range(len(words) - width + 1):
            if min_rank_by_window[" ".join(words[i : i + width])] < rank:
                removed_positions.update(range(i, i + width))
        kept_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), kept_words


def summary(result):
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    )


@pytest.mark.parametrize("width", [1, 5, 14])
def test_small_vocabulary_texts_match_reference(spark, width):
    rng = random.Random(width)
    vocabulary = ["a ", "b\n", "long-word-A-long-word\t ", "long-word-B-long-word "]
    texts = (
        "".join(rng.choices(vocabulary, [9, 3, 1, 1], k=rng.randint(0, 80)))
        for _ in range(150)
    )
    rows = [(rng.randrange(100), text) for text in texts]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = drop_repeated_passages(documents(spark, rows), width).collect()
    assert summary(result) == sort_rows(reference_substring_dedup(rows, width))


def test_edge_case_texts_and_widely_shared_passage_match_reference(spark):
    passage = generate_text(70, 1)
    long_text = generate_text(30_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        "la " * 5_000,
        "la " * 3_000,
        generate_text(49, 1),
        generate_text(50, 1),
    ]
    texts += [
        f"{generate_text(seed % 60, seed)} {passage} {generate_text(9, -seed)}"
        for seed in range(10, 400)
    ]
    rows = [
        *enumerate(texts),
        (None, passage),
        (-1, generate_text(55, 3)),
        (-1, generate_text(55, 3)),
    ]
    result = drop_repeated_passages(
        add_conflicting_columns(documents(spark, rows), "spans", "removed")
    ).collect()
    assert summary(result) == sort_rows(reference_substring_dedup(rows, 50))
    assert {(row.spans, row.version) for row in result} == {("mine", "mine")}
    assert [row.text for row in result if row.doc_id == 0] == [None]


def test_preserves_text_outside_removed_spans(spark):
    rows = [(1, " a b c\n"), (2, "\tx  y\na b\tc z\n\na b c "), (3, "a b c")]
    result = sorted(drop_repeated_passages(documents(spark, rows), 3).collect())
    assert [(row.text, row.removed) for row in result] == [
        (" a b c\n", []),
        ("\tx  y\nz\n\n", [(2, 5), (6, 9)]),
        ("", [(0, 3)]),
    ]
    assert drop_repeated_passages(documents(spark, [])).collect() == []


def test_minimisers_prefer_rare_phrases_over_common_ones():
    boilerplate = generate_text(45, 0)
    texts = pa.array(
        [
            f"{generate_text(20, seed)} {boilerplate} {generate_text(20, -seed)}"
            for seed in range(1, 300)
        ]
    )

    def max_minimiser_share(common_hashes):
        counts = np.unique(
            Minimisers(50, common_hashes).cut(texts).minimiser, return_counts=True
        )[1]
        return counts.max() / counts.sum()

    assert max_minimiser_share(np.zeros(0, int)) > 0.2
    assert (
        max_minimiser_share(hash_phrases(*Words(pa.array([boilerplate])).spaced(), 50))
        < 0.01
    )


def test_sample_corpus_matches_reference(spark, medium_data, sample_texts):
    expected = [
        (*counts, hashlib.sha256(" ".join(kept_words).encode()).hexdigest())
        for *counts, kept_words in reference_substring_dedup(sample_texts, 50)
    ]
    assert sorted(
        queries.deduplicated_passages(spark, medium_data).collect()
    ) == sorted(expected)
