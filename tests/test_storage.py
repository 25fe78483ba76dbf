from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from lendwheel.relational.rows import create_literal_df
from lendwheel.sources.schemas import LONG, ORDERS_SCHEMA, TEXT, build_schema
from lendwheel.storage import keyed
from lendwheel.storage.keyed import KeyedTable
from lendwheel.storage.scratch import materialize, get_checkpoint_dir
from lendwheel.storage.stored import StoredTable
from tests.support import settings, stopping_at

VERSIONED_SCHEMA = build_schema(key=TEXT, value=TEXT, version=LONG)


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def table(spark, output_dir):
    return StoredTable(spark, output_dir, "numbers")


def test_replace_and_append(spark, output_dir, table):
    table.replace(spark.range(3))
    table.replace(spark.range(5, 7))
    table.append(spark.range(1))
    assert ids(StoredTable(spark, output_dir, "numbers").read()) == [0, 5, 6]


def test_replace_accepts_df_read_from_same_table(spark, table):
    original_df = table.replace(spark.range(3))
    assert ids(table.replace(original_df.filter("id > 0"))) == [1, 2]
    assert ids(original_df) == [0, 1, 2]


def test_interrupted_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    with stopping_at("numbers"):
        table.replace(spark.range(9))
    assert ids(table.read()) == [0, 1]
    assert table.superseded() == []

    table.replace(spark.range(3))
    assert ids(table.read()) == [0, 1, 2]
    assert [Path(directory).is_dir() for directory in table.superseded()] == [
        True,
        True,
    ]


def test_replace_appended_preserves_first_write(spark, table):
    for start in range(3):
        table.append(spark.range(start, start + 1), f"batch-{start}")
    table.replace_appended(spark.range(7, 8))
    table.append(spark.range(8, 9))
    assert ids(table.read()) == [0, 7, 8]
    assert table.labels()[0] == "batch-0" and len(table.superseded()) == 2


def test_glob_characters_in_path_are_treated_literally(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "runs [1] {a,b}*"), "numbers")
    assert ids(table.replace(spark.range(2))) == [0, 1]


def test_labelled_append_is_idempotent(spark, table):
    for label in ("batch-0", "batch-1", "batch-1", "batch-0"):
        table.append(spark.range(1), label)
    assert ids(table.read()) == [0, 0]


def test_append_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_insert_new_skips_existing_keys(spark, table):
    table.insert_new(spark.range(3), "id")
    table.insert_new(spark.range(2, 5), "id")
    assert ids(table.read()) == [0, 1, 2, 3, 4]


def test_table_creation_with_schema_is_idempotent(spark, output_dir):
    for _ in range(2):
        StoredTable(spark, output_dir, "orders", ORDERS_SCHEMA).create_unless_exists()
    table = StoredTable(spark, output_dir, "orders")
    assert len(table.labels()) == 1
    assert table.read().schema == ORDERS_SCHEMA
    assert table.read().isEmpty()


def test_append_rejects_schema_mismatch(spark, output_dir):
    with pytest.raises(AnalysisException, match="order_id"):
        StoredTable(spark, output_dir, "orders", ORDERS_SCHEMA).append(spark.range(1))


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


@pytest.mark.parametrize(
    ("compact_after", "rewrite_from"), [(2, 0.0), (2, 1.0), (64, 0.1)]
)
@pytest.mark.parametrize("batches", [(0, 1, 2), (2, 0, 1, 0)])
def test_merge_result_is_independent_of_batch_order(
    spark, monkeypatch, table, batches, compact_after, rewrite_from
):
    monkeypatch.setattr(keyed, "REWRITE_FROM_SHARE", rewrite_from)
    monkeypatch.setattr(keyed, "COMPACT_AFTER_WRITES", compact_after)
    batch_rows = [
        [("a", "first", 1), ("c", "new", 1)],
        [("a", None, 3), ("a", "second", 2), ("a", None, 3)],
        [("c", "newer", 2)],
    ]
    keyed_table = KeyedTable(table, ["key"], ["version"])
    initial_df = create_literal_df(
        spark, [(key, "start", None) for key in "aabb"], VERSIONED_SCHEMA
    )
    keyed_table.start_from(initial_df.drop("version"), VERSIONED_SCHEMA)

    for batch_index in batches:
        keyed_table.merge(
            create_literal_df(spark, batch_rows[batch_index], VERSIONED_SCHEMA)
        )

    unchanged_row = ("b", "start", None)
    assert sorted(keyed_table.read().collect()) == [
        ("a", None, 3),
        unchanged_row,
        unchanged_row,
        ("c", "newer", 2),
    ]
    assert len(table.labels()) <= compact_after


def test_merge_reports_and_writes_only_changed_rows(spark, table):
    keyed_table = KeyedTable(table, ["key"], ["version"], keep_first=True)
    keyed_table.merge(
        create_literal_df(
            spark, [("a", "x", 5), ("b", "x", 5), ("c", "x", 5)], VERSIONED_SCHEMA
        )
    )

    with keyed_table.merging(
        create_literal_df(spark, [("a", "y", 4), ("b", "y", 6)], VERSIONED_SCHEMA)
    ) as changes:
        assert changes.added.collect() == [("a", "y", 4)]
        assert changes.replaced.collect() == [("a", "x", 5)]

    assert table.read_layers().added.collect() == [("a", "y", 4)]


def test_compaction_splits_skewed_key_across_files(spark, table):
    keyed_table = KeyedTable(table, ["key"], ["version"], repeated_keys=True)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        keyed_table.start_from(
            spark.range(0, 8_000, 1, 8).selectExpr("'hot' AS key"), VERSIONED_SCHEMA
        )
        keyed_table.compact()

    counts_per_file = table.read().groupBy("_metadata.file_name").count().collect()
    assert sum(row_count for _, row_count in counts_per_file) == 8_000
    assert max(row_count for _, row_count in counts_per_file) <= 4_000


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert files and all(checkpoint_dir in file for file in files)


def test_checkpoint_dir_is_required_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
