from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, raise_error

from flowsieve.session import run_concurrently
from flowsieve.sources import store
from flowsieve.sources.local import create_small_dataframe
from flowsieve.sources.reports import REPORT_FORMATS, format_for_display, write_report
from flowsieve.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    checkpoint,
    checkpoint_root,
    release_checkpoints,
    scratch_scope,
)
from flowsieve.sources.store import StoredTable
from tests.support import assert_same_rows, collect_sorted_tuples


def rows(spark, **values):
    return create_small_dataframe(
        spark, values.items(), "key string, value int"
    ).coalesce(1)


def test_failed_write_preserves_table_and_retry_succeeds(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), key=["key"])
    table.replace(rows(spark, a=1))
    for write in (table.replace, table.upsert):
        with pytest.raises(Exception, match="stopped"):
            write(
                rows(spark, b=2).withColumn("value", raise_error("stopped").cast("int"))
            )
        assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.replace(rows(spark, b=2))
    assert collect_sorted_tuples(table.read()) == [("b", 2)]


def test_replace_preserves_old_versions_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    first_snapshot = StoredTable(spark, str(tmp_path)).replace(rows(spark, a=1))
    StoredTable(spark, str(tmp_path)).replace(rows(spark, b=2))
    assert (tmp_path / "notes.txt").exists() and collect_sorted_tuples(
        first_snapshot
    ) == [("a", 1)]


def test_upserts_keep_latest_row_per_key_and_are_compacted(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), key=["key"])
    expected = {}
    for batch in (
        {"a": 1, "b": 1},
        {"b": 2, "c": 2},
        {"b": None},
        {"a": 4},
        {},
        {"d": 5},
    ):
        table.upsert(rows(spark, **batch))
        expected |= batch
        assert collect_sorted_tuples(store.read_table(spark, str(tmp_path))) == sorted(
            expected.items()
        )
    assert len(store.VersionLog(spark, str(tmp_path)).current()) == 2


def test_small_appends_are_compacted_without_rewriting_large_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(100_000))
    for i in range(9):
        table.append(spark.range(-i - 1, -i, 1, 1), f"batch-{i}")
    table.append(spark.range(1), "batch-0")
    first_version, *later_versions = store.VersionLog(spark, str(tmp_path)).current()
    assert first_version.number == 1 and len(later_versions) <= 4
    assert table.read().count() == table.read().distinct().count() == 100_009


def test_bucketed_table_lookup_reflects_later_upserts(spark, tmp_path, tiny_tasks):
    table = StoredTable(spark, str(tmp_path), key=["key"])
    table.replace(rows(spark, **{f"k{i}": 0 for i in range(400)}))
    assert collect_sorted_tuples(table.matching(rows(spark, k7=0, absent=0))) == [
        ("k7", 0)
    ]
    table.upsert(rows(spark, **{f"k{i}": 1 for i in range(100)}))
    table.upsert(rows(spark, k8=2))
    assert collect_sorted_tuples(table.matching(rows(spark, k7=0, k8=0, k300=0))) == [
        ("k300", 0),
        ("k7", 1),
        ("k8", 2),
    ]
    assert [
        version.buckets for version in store.VersionLog(spark, str(tmp_path)).current()
    ] == [10, 3]
    assert store.read_table(spark, str(tmp_path)).agg(
        count("*"), F.sum("value")
    ).first() == (400, 101)


def test_table_can_be_bucketed_on_first_write(spark, tmp_path, tiny_tasks):
    table = StoredTable(spark, str(tmp_path), key=["key"])
    df = rows(spark, **{f"k{i}": i for i in range(100)})
    assert_same_rows(table.replace_laid_out(df), df)
    assert collect_sorted_tuples(table.matching(rows(spark, k7=0, absent=0))) == [
        ("k7", 7)
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["00000001-full~0~3"]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in ("batch-11", "batch-1", "batch-11"):
        table.append(rows(spark, a=len(batch_id)), batch_id)
    assert collect_sorted_tuples(table.read()) == [("a", 7), ("a", 8)]


def test_read_before_first_write_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        StoredTable(spark, f"{tmp_path}/absent").read()


@pytest.mark.parametrize("file_format", REPORT_FORMATS)
def test_report_round_trip(spark, tmp_path, file_format):
    names = ["", None, " padded ", 'a "b",\nc', "back\\slash", "#first", "é"]
    report = spark.createDataFrame(
        [(name, 1 / 3 if name else None) for name in names], "name string, auc double"
    )
    assert_same_rows(write_report(report, str(tmp_path), file_format), report)


def test_format_for_display(spark):
    report = spark.createDataFrame(
        [(7, 2 / 3, None, 1234.567)],
        "rows int, f1 double, auc double, fit_seconds double",
    )
    assert collect_sorted_tuples(format_for_display(report)) == [
        (7, "0.6667", None, "1234.57")
    ]


def test_scratch_scope_uses_checkpoint_root_and_deletes_only_its_own_files(spark):
    def create_checkpoint_file():
        return Path(
            checkpoint(rows(spark, a=1)).inputFiles()[0].removeprefix("file://")
        )

    unscoped_file = create_checkpoint_file()
    with scratch_scope(spark):
        scoped_files = run_concurrently(
            spark, create_checkpoint_file, create_checkpoint_file
        )
        assert all(
            file.exists() and file.is_relative_to(checkpoint_root(spark))
            for file in scoped_files
        )
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)


def test_release_checkpoints_ignores_published_and_derived_dataframes(spark, tmp_path):
    published = StoredTable(spark, str(tmp_path)).replace(rows(spark, a=1))
    checkpointed = checkpoint(rows(spark, b=2))
    release_checkpoints(published, checkpointed.select("key"))
    assert collect_sorted_tuples(published.union(checkpointed)) == [("a", 1), ("b", 2)]
    release_checkpoints(checkpointed)
    assert not Path(checkpointed.inputFiles()[0].removeprefix("file://")).exists()


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://host"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        checkpoint_root(
            SimpleNamespace(
                sparkContext=context, conf={CHECKPOINT_DIR_SETTING: "shared"}
            )
        )
        == "shared"
    )
