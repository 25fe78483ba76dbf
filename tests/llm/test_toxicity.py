import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendwheel.llm import queries, toxicity
from lendwheel.llm.arrays import to_code_points
from lendwheel.llm.character_model import train_character_model, to_symbols
from lendwheel.llm.deobfuscation import Deobfuscator
from lendwheel.llm.toxicity import (
    TOXICITY_THRESHOLD,
    train_toxicity_model,
    deobfuscate_texts,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)

# Obfuscated insults mapped to their plain text. All are synthetic test data.
OBFUSCATION_CASES = {
    "you 1d10t": "you idiot",
    "the s t u p i d one": "the stupid one",
    "P.A.T.H.E.T.I.C l0ser!!": "pathetic loser!!",
    "scuuuum and trashhhh": "scum and trash",
    "c l 0 w n, m0r0n": "clown, moron",
    "w-o-r-t-h-l-e-s-s": "worthless",
}


@pytest.fixture(scope="module")
def model(spark, medium_data):
    tables = (
        queries.read_corpus_table(spark, medium_data, name)
        for name in ("documents", "labels")
    )
    return train_toxicity_model(*tables)


def test_obfuscated_insults_are_restored_and_scored_as_toxic(spark, model):
    df = documents(spark, enumerate(OBFUSCATION_CASES))
    result = score_toxicity(deobfuscate_texts(df, model.spelling), model).collect()
    assert {row.text: row.restored for row in result} == OBFUSCATION_CASES
    assert min(row.score for row in result) >= TOXICITY_THRESHOLD


def test_deobfuscation_preserves_plain_text(model, sample_texts):
    texts = [
        text.lower()
        for _, text in sample_texts
        if "$$$" not in text and "!!" not in text
    ]
    restored_words = set(" ".join(Deobfuscator(model.spelling).restore(texts)).split())
    assert len(restored_words - set(" ".join(texts).split())) < 0.02 * len(
        restored_words
    )


@pytest.mark.parametrize("text", ["m0r0nn 1s", "a b 5t.up", "l00s3r!", "haa7e  @t"])
def test_fragment_decoding_finds_minimum_cost_path(model, text):
    decoder = Deobfuscator(model.spelling)
    padded = f"\n\n{text}\n\n"

    def path_cost(path):
        words = bytes(
            to_symbols(to_code_points("".join(candidate for candidate, _ in path)))
        ).split(b"\0")
        padded_words = (np.array([0, 0, *word, 0]) for word in words if word)
        spelling_cost = sum(
            model.spelling[ids[:-2], ids[1:-1], ids[2:]].sum() for ids in padded_words
        )
        return spelling_cost + sum(channel_cost for _, channel_cost in path)

    best_path = min(
        product(*(decoder._readings(padded, i) for i in range(len(padded)))),
        key=path_cost,
    )
    assert decoder.restore([text]) == [
        "".join(candidate for candidate, _ in best_path)[2:-2]
    ]


def test_character_model_is_independent_of_partitioning(spark):
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(500, 1), "qzx " * 50]))
    single_partition, multi_partition = (
        train_character_model(documents(spark, rows, n)) for n in (1, 7)
    )
    assert np.array_equal(single_partition, multi_partition)
    assert np.allclose(np.exp(-single_partition).sum(axis=-1), 1, atol=1e-5)
    assert np.exp(-single_partition[tuple(to_symbols(to_code_points("qzx")))]) > 0.8


def test_edge_case_and_benign_texts_score_below_threshold(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "more work on the track, closed ideas",
        "a" * 50_000 + " 1!" * 5_000,
    ]
    df = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "score", "restored"
    )
    result = score_toxicity(df, model).collect()
    assert [0 < row.score < TOXICITY_THRESHOLD for row in result] == [True] * len(texts)
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_precision_and_recall(spark, large_data):
    labels_df = queries.read_corpus_table(spark, large_data, "labels")
    rows = (
        queries.toxicity_scores(spark, large_data).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    predicted, actual = np.array(
        [(row.predicted, row.toxic) for row in rows if row.held_out]
    ).T
    assert predicted @ actual >= 0.92 * max(predicted.sum(), actual.sum())


def test_held_out_labels_do_not_affect_scores(spark, small_data, tmp_path):
    documents_df, labels_df = (
        queries.read_corpus_table(spark, small_data, name)
        for name in ("documents", "labels")
    )
    flipped_label = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    before_df, after_df = (
        queries.with_toxicity(documents_df, data_dir)
        for data_dir in (small_data, str(tmp_path))
    )
    assert sorted(before_df.collect()) == sorted(after_df.collect())


@pytest.mark.parametrize(
    ("texts", "labels", "expected"),
    [
        ([], [], 0.1),
        (
            [(1, None), (1, "x"), (2, "y"), (None, "z")],
            [(1, 0), (1, 0), (2, None), (None, 1)],
            0.05,
        ),
    ],
)
def test_falls_back_to_base_rate_when_a_class_is_missing(
    spark, texts, labels, expected
):
    trained_model = train_toxicity_model(
        documents(spark, texts), table(spark, labels, "doc_id long, toxic int")
    )
    (row,) = score_toxicity(
        documents(spark, [(1, "anything")]), trained_model
    ).collect()
    assert row.score == pytest.approx(expected)


@pytest.mark.parametrize(
    ("count", "most"), [(0, 5), (3, 5), (200_000, 1), (200_000, 4_000)]
)
def test_bottom_k_sample_matches_full_sort(spark, count, most):
    ids_df = spark.range(count).toDF("doc_id")
    sample_df = toxicity._bottom_k_sample(ids_df, count, most).select("doc_id")
    assert (
        sample_df.collect()
        == ids_df.orderBy(F.xxhash64("doc_id")).limit(most).collect()
    )
