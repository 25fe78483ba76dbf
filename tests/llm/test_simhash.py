import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lendwheel.llm import queries
from lendwheel.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    simhash_groups,
)
from lendwheel.llm.trie_join import BinaryTries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    generate_text,
    table,
    sort_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import get_query_plan, settings


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts]
    bit_counts = (
        np.count_nonzero(np.array(hashes, np.uint64) & (1 << bit)) for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def close_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_duplicate_groups(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return [
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in find_connected_components(fingerprints, edges).items()
    ]


def generate_clustered_fingerprints(count):
    rng = random.Random(count)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 20))]
    bit_flips = (rng.sample(range(64), rng.randint(0, 5)) for _ in range(count))
    return sorted(
        {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_trie_join_matches_brute_force_within_each_trie(distance):
    segments = [
        generate_clustered_fingerprints(800),
        [7],
        generate_clustered_fingerprints(100),
    ]
    values = np.array([value for segment in segments for value in segment], np.uint64)
    tries = BinaryTries(values, np.array(list(map(len, segments))))
    actual = [
        tuple(sorted(pair))
        for left, right in tries.close_pairs(distance)
        for pair in zip(left.tolist(), right.tolist(), strict=True)
    ]
    assert sorted(actual) == sorted(
        pair for segment in segments for pair in close_pairs(segment, distance)
    )


def test_splitting_large_subtrees_preserves_connected_components(spark):
    values = (
        np.array(generate_clustered_fingerprints(400), np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = table(spark, zip(values), "fingerprint long")
    edges = build_fingerprint_edges(fingerprints_df, 3, subtree_leaves=10).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, close_pairs(values, 3)
    )


def test_edge_case_texts_and_near_duplicates_match_reference(spark):
    base_words = generate_text(1_500, 1).split()
    near_duplicates = [
        " ".join(base_words[: len(base_words) - 6 * step]) for step in range(15)
    ]
    rows = list(
        enumerate(
            [
                *near_duplicates,
                *EDGE_CASE_TEXTS,
                "two words",
                "a b c d",
                generate_text(40_000, 2),
            ]
        )
    )
    groups = simhash_groups(
        add_conflicting_columns(documents(spark, rows), "fingerprint", "kept")
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert sorted(actual) == reference_duplicate_groups(rows)
    assert len({row[2] for row in actual}) < len({row[1] for row in actual})


def test_sample_corpus_matches_reference(spark, medium_data, sample_texts):
    expected = [
        (doc_id, f"{bits:016x}", root)
        for doc_id, bits, root in reference_duplicate_groups(sample_texts)
    ]
    assert sorted(
        queries.near_duplicate_groups(spark, medium_data).collect()
    ) == sorted(expected)


def test_keeps_one_document_per_duplicate_group(spark):
    text_a, text_b, text_c = (generate_text(50, seed) for seed in range(3))
    rows = [
        (2, text_a),
        (2, text_a),
        (2, text_b),
        (None, text_a),
        (5, text_b),
        (None, text_c),
    ]
    rows += [(7, None), (8, " ")]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(documents(spark, rows), "_key", "kept")
    )
    expected = [(2, text_a), (2, text_b), (None, text_c), (7, None)]
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        expected
    )
    assert deduplicated_df.columns[-2:] == ["_key", "kept"]
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_drop_near_duplicates_shuffles_texts_once(spark, small_data):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(
            queries.read_corpus_table(spark, small_data, "documents")
        )
        plan_above_scan, _, _ = get_query_plan(deduplicated_df).partition("FileScan")
    assert plan_above_scan.count("Exchange") == 1
