"""Tests that streaming jobs produce correct output after a mid-batch failure, a restart and new input files."""

import itertools
from datetime import datetime
from functools import partial, partialmethod

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flowsieve.jobs import updates
from flowsieve.plans import networks_sql, streams_sql
from flowsieve.schema import SchemaError
from flowsieve.session import ROWS_PER_TASK_SETTING
from flowsieve.sources.folders import Folder
from flowsieve.streaming import alerts, tables
from flowsieve.streaming.feed import Feed
from tests import awkward
from tests.support import assert_same_rows, make_df, make_payment, run_sql, write_table

FEED = awkward.generate_tables()["payment_feed"]


@pytest.fixture
def interrupted(spark, tmp_path, monkeypatch):
    """Return a runner that fails a job just before a commit, then just after it, then runs it to completion."""

    def run_with_failures(job):
        feed_dir, commit = tmp_path / "feed", Folder.touch
        feed_dir.mkdir()
        run_job = partial(
            job,
            spark,
            Feed(str(feed_dir), files_per_batch=1),
            output=str(tmp_path / "out"),
        )
        for i in range(2):
            write_table(feed_dir / f"{i}.parquet", "payment_feed", FEED[i::3])

        def inject_failure(self, marker, after_commit):
            if after_commit or "batch-1" not in marker:
                commit(self, marker)
            if "batch-1" in marker:
                raise OSError("stopped for the test")

        for after_commit in (False, True):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped for the test"
            ):
                patch.setattr(
                    Folder,
                    "touch",
                    partialmethod(inject_failure, after_commit=after_commit),
                )
                run_job()
        write_table(feed_dir / "2.parquet", "payment_feed", FEED[2::3] + FEED[:5])
        return run_job()

    return run_with_failures


def test_payments_are_ingested_exactly_once(interrupted, awkward_data):
    accepted, quarantine = interrupted(tables.land_feed)
    ingested = accepted.read().unionByName(quarantine.read(), allowMissingColumns=True)
    expected = run_sql(streams_sql.LANDED_PAYMENTS, awkward_data)
    ingested = ingested.selectExpr("*", "coalesce(reason, 'accepted') AS outcome")
    assert_same_rows(ingested.select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            tables.track_components, streams_sql.FEED_COMPONENTS, id="components"
        ),
        pytest.param(tables.track_degrees, streams_sql.FEED_DEGREES, id="degrees"),
        pytest.param(tables.track_days, streams_sql.DAILY_COUNTS, id="days"),
    ],
)
def test_feed_only_streams_recover_from_failures(
    interrupted, awkward_data, job, statement
):
    actual = interrupted(job).read().drop("degree")
    assert_same_rows(actual, run_sql(statement, awkward_data).select(actual.columns))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(tables.track_edges, streams_sql.CURRENT_EDGES, id="edges"),
        pytest.param(alerts.alert_on_feed, streams_sql.NETWORK_ALERTS, id="alerts"),
    ],
)
def test_streams_bootstrapped_from_history_recover_from_failures(
    interrupted, awkward_data, job, statement
):
    actual = interrupted(
        partial(job, history=f"{awkward_data}/payments.parquet")
    ).read()
    assert_same_rows(actual, run_sql(statement, awkward_data))


def test_streams_sharing_output_dir_each_process_entire_feed(
    spark, awkward_data, tmp_path
):
    feed = Feed(f"{awkward_data}/payment_feed.parquet")
    output_dir = str(tmp_path)
    updates.store_components(spark, f"{awkward_data}/payments.parquet", output_dir)
    landing_tables = tables.land_feed(spark, feed, output_dir)
    assignment = tables.track_components(spark, feed, output_dir).read()
    assert sum(table.read().count() for table in landing_tables) == len(
        {row["txn_id"] for row in FEED}
    )
    assert_same_rows(
        assignment,
        run_sql(networks_sql.MERGED_COMPONENTS, awkward_data).drop_columns(
            "old_component_id"
        ),
    )


def test_land_feed_rejects_missing_column_and_preserves_extra_column(spark, tmp_path):
    feed_df = make_df(spark, FEED, "payment_feed")
    feed_df.drop("label").write.parquet(f"{tmp_path}/short")
    with pytest.raises(SchemaError, match="label must be int but is missing"):
        tables.land_feed(spark, Feed(f"{tmp_path}/short"), f"{tmp_path}/out")
    feed_df.selectExpr("*", "'app' AS `Ordered by.`").write.parquet(f"{tmp_path}/wide")
    assert (
        tables.land_feed(spark, Feed(f"{tmp_path}/wide"), f"{tmp_path}/out")
        .accepted.read()
        .first()["Ordered by."]
    )


def test_missing_column_in_later_file_fails_stream_before_write(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    output_dir = f"{tmp_path}/out"
    feed_dir.mkdir()
    write_table(feed_dir / "0.parquet", "payment_feed", FEED[::2])
    accepted = tables.land_feed(spark, Feed(str(feed_dir)), output_dir).accepted
    initial_count = accepted.read().count()
    write_table(tmp_path / "whole.parquet", "payment_feed", FEED[1::2])
    pq.write_table(
        pq.read_table(tmp_path / "whole.parquet").drop_columns("label"),
        feed_dir / "1.parquet",
    )
    with pytest.raises(StreamingQueryException, match="1.parquet: label is missing"):
        tables.land_feed(spark, Feed(str(feed_dir)), output_dir)
    assert accepted.read().count() == initial_count


def bytes_read(spark):
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


@pytest.mark.parametrize("table", ["edges", "components"])
def test_small_batch_avoids_full_history_scan(spark, setting, tmp_path, table):
    setting(ROWS_PER_TASK_SETTING, "2000")
    setting("parquet.hadoop.vectored.io.enabled", "false")
    history_path = f"{tmp_path}/history"
    feed_dir = tmp_path / "feed"
    output_dir = f"{tmp_path}/out"
    pairs = spark.range(60_000).selectExpr(
        "id AS txn_id", "sha2(string(id), 512) AS sender", "string(id) AS receiver"
    )
    pairs.crossJoin(
        make_df(spark, [make_payment(0, "", "")]).drop(*pairs.columns)
    ).write.parquet(history_path)
    if table == "components":
        updates.store_components(spark, history_path, output_dir)
    job = (
        partial(tables.track_edges, history=history_path)
        if table == "edges"
        else tables.track_components
    )
    feed_dir.mkdir()
    for i in range(2):
        new_payment = make_payment(
            -1 - i, "7", str(8 + i), posted_at=datetime(2024, 11, 1)
        )
        write_table(feed_dir / f"{i}.parquet", "payment_feed", [new_payment])
        bytes_before = bytes_read(spark)
        output_table = job(spark, Feed(str(feed_dir)), output=output_dir)
    batch_bytes = bytes_read(spark) - bytes_before
    bytes_before = bytes_read(spark)
    rows = output_table.read().toArrow()
    assert batch_bytes < (bytes_read(spark) - bytes_before) / 4
    assert (
        len(rows) == 60_002
        if table == "edges"
        else len(rows["component_id"].unique()) == 59_998
    )


def test_failed_feature_update_recovers_without_full_history_scan(
    spark, setting, tmp_path, monkeypatch
):
    setting("parquet.hadoop.vectored.io.enabled", "false")
    feature_store = updates.StoredFeatures(spark, str(tmp_path))
    commit = Folder.touch
    pairs = spark.range(90_000).selectExpr(
        "id AS txn_id", "sha2(string(id), 512) AS sender", "string(id) AS receiver"
    )
    feature_store.replace(pairs)
    setting(ROWS_PER_TASK_SETTING, "5000")
    batch = make_df(spark, [make_payment(-1, "7", "8")])
    append_counter = itertools.count(1)

    def fail_on_last_append(self, marker):
        if "-append" in marker and next(append_counter) == 3:
            raise OSError("stopped for the test")
        commit(self, marker)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patch.setattr(Folder, "touch", fail_on_last_append)
        feature_store.merge(batch)
    bytes_before = bytes_read(spark)
    feature_store.merge(batch)
    batch_bytes = bytes_read(spark) - bytes_before
    bytes_before = bytes_read(spark)
    rows = feature_store.features.read().toArrow()
    assert batch_bytes < (bytes_read(spark) - bytes_before) / 4
    assert (
        sorted(rows.filter(rows["is_refreshed"])["degree"].to_pylist()) == [1, 1, 2, 2]
        and len(rows) == 180_000
    )


def test_stream_persists_state_to_disk_and_leaves_session_conf_unchanged(
    spark, awkward_data, tmp_path
):
    original_conf = spark.conf.getAll
    tables.track_days(
        spark, Feed(f"{awkward_data}/payment_feed.parquet"), str(tmp_path)
    )
    assert list(tmp_path.glob("progress/days/state/**/*.changelog"))
    assert spark.conf.getAll == original_conf
