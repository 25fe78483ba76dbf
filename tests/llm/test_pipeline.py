import corpus_pipeline
from lendwheel.llm.frames import staged
from lendwheel.llm.queries import read_corpus_table
from tests.llm.support import generate_text, table, add_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STORY = generate_text(300, 1)
PASSAGE = generate_text(60, 2)
LINE = generate_text(30, 3)
# Synthetic documents. Each must either trigger one stage or pass through all of them unchanged.
SEEDED_DOCUMENTS = {
    -9: STORY,
    -8: f"{generate_text(100, 4)} {PASSAGE}\n\n{LINE}",
    -7: f"{generate_text(30, 5)} you stup1d w o r t h l e s s m0r0n",
    -6: f"{generate_text(40, 6)}\n{LINE}!",
    -5: STORY,
    -4: STORY.encode().upper().decode(),
    -3: f"{PASSAGE} {generate_text(100, 7)}",
    -2: None,
    -1: "",
}


def test_each_stage_processes_previous_stage_output(spark, small_data):
    seeded_df = table(
        spark,
        [(doc_id, text, None, "test", 0) for doc_id, text in SEEDED_DOCUMENTS.items()],
        DOCUMENTS_SCHEMA,
    )
    docs_df = add_conflicting_columns(
        read_corpus_table(spark, small_data, "documents").union(seeded_df),
        "score",
        "carried",
    )
    input_dtypes = docs_df.dtypes
    remaining = SEEDED_DOCUMENTS
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = staged(stage(spark, docs_df, small_data))
        rows = docs_df.filter("doc_id < 0").collect()
        dropped_by_stage[name] = remaining.keys() - {row.doc_id for row in rows}
        remaining = {row.doc_id: row.text for row in rows}
        assert docs_df.dtypes == input_dtypes

    assert dropped_by_stage == {
        "toxicity": {-7},
        "line_dedup": {-5},
        "simhash_near_dedup": {-4, -1},
        "substring_dedup": set(),
    }
    assert remaining == {
        -9: STORY,
        -8: SEEDED_DOCUMENTS[-8],
        -6: generate_text(40, 6),
        -3: generate_text(100, 7),
        -2: None,
    }
    assert docs_df.filter("NOT n_chars <=> length(text) OR score != 'mine'").isEmpty()
    packed_df = corpus_pipeline.pack(spark, docs_df, small_data).filter("piece = 0")
    assert sorted(packed_df.select("doc_id").collect()) == sorted(
        docs_df.select("doc_id").collect()
    )


def test_handles_empty_corpus(spark, tmp_path):
    for name, schema in (
        ("documents", DOCUMENTS_SCHEMA),
        ("labels", "doc_id long, toxic int"),
    ):
        table(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
