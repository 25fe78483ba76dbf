import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendwheel.llm import queries
from lendwheel.llm.packing import assemble_sequences, pack_chunks
from lendwheel.llm.packing_plan import plan_packing
from lendwheel.llm.pieces import tokenize_and_chunk
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    sort_rows,
    add_conflicting_columns,
)


def reference_chunks(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk_ids = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk_ids), np.array(
                chunk_ids, "<u4"
            ).tobytes()


def validate_and_count_sequences(placements, capacity):
    """Assert that the sequences are contiguous and within capacity, and return their count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def get_planned_placements(counts, capacity, num_groups, large_share):
    return [
        (step.first_sequence + sequence, step.offset + copy * step.length, step.length)
        for step in plan_packing(counts, capacity, num_groups, large_share)
        for sequence in range(step.sequences)
        for copy in range(step.copies)
    ]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40)),
    st.integers(1, 30),
    st.sampled_from([0, 0.1, 1 / 3]),
)
def test_plan_places_each_chunk_exactly_once(counts, num_groups, large_share):
    placements = get_planned_placements(counts, 60, num_groups, large_share)
    validate_and_count_sequences(placements, 60)
    assert Counter(length for *_, length in placements) == counts


def test_configuration_packing_uses_fewer_sequences_than_best_fit():
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        validate_and_count_sequences(
            get_planned_placements(counts, 100, 5, large_share=1), 100
        )
        == 1100
    )
    assert (
        validate_and_count_sequences(
            get_planned_placements(counts, 100, 5, large_share=0.2), 100
        )
        == 900
    )


def test_plan_is_compact_and_near_optimal_for_trillions_of_chunks():
    rng = random.Random(1)
    counts = {length: rng.randint(1, 10**12 // length) for length in range(1, 513)}
    plan = plan_packing(counts, 512, 64, 1 / 3)
    lower_bound = sum(length * count for length, count in counts.items()) / 512
    assert len(plan) < 5_000
    assert (
        max(step.first_sequence + step.sequences for step in plan) < 1.001 * lower_bound
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_chunk_token_ids_match_reference_tokenizer(spark, tokenizer_dir, name, by_word):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, generate_text(20_000, 1)]),
        (None, "x"),
        (3, "one"),
    ]
    path = f"{tokenizer_dir}/{name}"
    chunks_df = tokenize_and_chunk(
        add_conflicting_columns(documents(spark, rows), "ids"),
        path,
        16,
        1,
        by_word=by_word,
    )
    assert sort_rows(chunks_df.collect()) == sort_rows(reference_chunks(rows, path, 16))


def test_sample_data_packs_within_one_sequence_of_lower_bound(
    spark, medium_data, sample_texts, tokenizer_dir
):
    rows = queries.packed_sequences(spark, medium_data).collect()
    chunks = reference_chunks(sample_texts, f"{tokenizer_dir}/word_bpe_49k.json", 4096)
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    assert sort_rows(row[:5] for row in rows) == sort_rows(expected)
    num_sequences = validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 4096
    )
    assert num_sequences <= math.ceil(sum(row.length for row in rows) / 4096) + 1


def test_handles_duplicate_chunks_and_invalid_lengths(spark):
    rows = [(1, 0, 4)] * 5 + [(None, None, 6), (2, 0, None), (3, 0, 11), (4, 0, 0)]
    chunks_df = add_conflicting_columns(
        table(spark, rows, "doc_id long, piece int, length long"), "size", "offset"
    )
    packed = pack_chunks(chunks_df, 10).collect()
    placements = [
        (row.sequence_id, row.offset, row.length)
        for row in packed
        if row.offset is not None
    ]
    assert validate_and_count_sequences(placements, 10) == 3
    assert sorted(row.doc_id for row in packed if row.sequence_id is None) == [2, 3, 4]
    assert [row["size"] for row in packed] == ["mine"] * len(rows)


def test_assembled_sequences_contain_chunks_at_assigned_offsets(spark, tokenizer_dir):
    docs_df = documents(spark, [(i, generate_text(i, i)) for i in range(12)])
    packed_df = pack_chunks(
        tokenize_and_chunk(docs_df, f"{tokenizer_dir}/word_bpe_49k.json", 24, 1), 24
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert (
            sequence.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)]
            == chunk.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_empty_input_produces_empty_manifest(spark):
    assert queries.build_packing_manifest(documents(spark, [])).collect() == []
