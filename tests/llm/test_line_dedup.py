import random
from collections import Counter, defaultdict
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendwheel.llm import line_candidates, queries
from lendwheel.llm.line_dedup import drop_repeated_lines
from lendwheel.llm.minhash import LineSimilarity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    generate_text,
    sort_rows,
    add_conflicting_columns,
    split_words,
)


def get_shingles(line):
    return {line[i : i + 5] for i in range(max(len(line) - 4, 1))}


def jaccard_similarity(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def reference_line_dedup(rows, is_candidate_pair=lambda left, right: True):
    """Deduplicate lines by brute-force comparison of all pairs."""
    first_positions = {}
    for doc_id, text in sorted(rows):
        for line_number, line in enumerate((text or "").split("\n")):
            if split_words(line):
                first_positions.setdefault(line, (doc_id, line_number))
    shingle_sets = sorted(
        ((get_shingles(line), line) for line in first_positions),
        key=lambda x: len(x[0]),
    )
    edges = [
        (first_positions[left], first_positions[right])
        for (small, left), (large, right) in combinations(shingle_sets, 2)
        if len(small) >= 0.79 * len(large)
        and jaccard_similarity(small, large) >= 0.8
        and is_candidate_pair(left, right)
    ]
    canonical_positions = set(
        find_connected_components(first_positions.values(), edges).values()
    )
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for i, line in enumerate(lines)
            if (doc_id, i) in canonical_positions or not split_words(line)
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def mutate_line(line, num_edits, rng):
    characters = list(line)
    for i in rng.sample(range(len(line)), num_edits):
        characters[i] = rng.choice("XYZ")
    return "".join(characters)


@pytest.mark.parametrize("words", [8, 40, 400])
def test_lsh_bands_have_high_recall_at_threshold(words):
    lines = [generate_text(words, seed) for seed in range(1_000)]
    truncated = [line[: 4 + int(0.8 * (len(line) - 4)) + 1] for line in lines]
    keys = LineSimilarity().band_keys(lines + truncated)
    assert np.mean((keys[:1_000] == keys[1_000:]).any(axis=1)) >= 0.98
    assert not (keys[:999] == keys[1:1_000]).any()


def test_edge_cases_transitive_matches_and_threshold_boundary(spark):
    long_line = generate_text(20_000, 1)
    words = generate_text(60, 2).split()
    chain = [" ".join(words[start : start + 40]) for start in range(0, 20, 2)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_line,
        f"{long_line}!\n\nend\nend",
        *chain[::-1],
    ]
    texts += [
        "abcdefghijklmnopqrstuvwx",
        "abcdefghijklmnopqrst",
        "0123456789ABCD",
        "0123456789A",
    ]
    rows = list(enumerate(texts))
    result_df = drop_repeated_lines(
        add_conflicting_columns(documents(spark, rows), "_lines", "line", "n_lines")
    )
    result = result_df.select(
        "doc_id", "text", "n_lines", "n_removed", "_lines"
    ).collect()
    assert sort_rows(result) == sort_rows(
        (*row, "mine") for row in reference_line_dedup(rows)
    )


def test_finds_all_matches_when_group_spans_many_blocks(spark):
    rng = random.Random(0)
    base_line = generate_text(30, 1)
    similarity = LineSimilarity(band_rows=2)
    dissimilar_lines = [mutate_line(base_line, 7, rng) for _ in range(40)]
    lines = [
        mutate_line(line, 1, rng)
        for line in [base_line] * 60 + dissimilar_lines + dissimilar_lines
    ]
    keys = dict(zip(lines, similarity.band_keys(lines), strict=True))
    rows = list(enumerate(lines))
    expected = reference_line_dedup(
        rows, lambda left, right: (keys[left] == keys[right]).any()
    )
    result = drop_repeated_lines(
        documents(spark, rows, 2), similarity, block_lines=4
    ).collect()
    assert sort_rows(result) == sort_rows(expected)


def test_bucketing_deduplicates_hot_lines_and_keys_per_task_without_losing_members():
    similarity = LineSimilarity()
    hot_line = generate_text(10, 1)
    base_line = generate_text(200, 2)
    near_duplicates = [f"{base_line} {generate_text(2, seed)}" for seed in range(1_200)]
    batches = [[hot_line, *chunk] for chunk in batched(near_duplicates, 40)]
    text_batches = (
        pa.record_batch({"text": lines}) for lines in [*batches, batches[-1]]
    )
    bucket_batches = map(
        pa.record_batch,
        line_candidates._bucket_band_keys(text_batches, similarity, 1_024),
    )
    by_bucket = pa.concat_batches(list(bucket_batches)).sort_by("bucket")

    by_key = by_bucket.filter(~by_bucket["large"].to_numpy(zero_copy_only=False))
    entries = np.frombuffer(
        b"".join(by_key["entries"].to_pylist()), line_candidates._ENTRY_DTYPE
    )
    emitted_counts = Counter(entries["key"].tolist())
    hot_keys, base_keys = similarity.band_keys([hot_line, base_line]).tolist()
    assert {emitted_counts[key] for key in hot_keys} == {1}
    assert {emitted_counts[key] for key in base_keys} == {
        line_candidates.MAX_SMALL_GROUP_SIZE + 1
    }

    members = defaultdict(set)
    for batch in line_candidates._groups([by_bucket]):
        for group, digest in zip(
            batch["group"].view(np.uint64), batch["digest"], strict=True
        ):
            members[int(group)].add(digest)
    expected_sizes = Counter(similarity.band_keys(near_duplicates).ravel().tolist())
    assert [len(members[key]) for key in base_keys] == [
        expected_sizes[key] for key in base_keys
    ]


def test_handles_duplicate_rows_and_ids(spark):
    rows = [
        (1, "first\nshared"),
        (1, "first\nshared"),
        (1, "other"),
        (None, "shared\nown"),
    ]
    result = (
        drop_repeated_lines(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert sort_rows(result) == sort_rows([*rows[:3], (None, "own")])
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_sample_data_matches_brute_force(spark, small_data):
    sample = pq.read_table(f"{small_data}/documents.parquet").to_pydict()
    rows = list(zip(sample["doc_id"], sample["text"], strict=True))
    result = queries.deduplicated_lines(spark, small_data).collect()
    assert sort_rows(result) == sort_rows(reference_line_dedup(rows))
