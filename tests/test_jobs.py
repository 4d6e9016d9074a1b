"""Tests for batch job outputs and idempotency."""

from datetime import UTC, datetime

import pytest

from flowsieve import cli
from flowsieve.jobs import updates
from flowsieve.jobs.triage import export_flagged_graph, export_subgraph, triage_exports
from flowsieve.operators.triage import compute_summary_stats, top_components
from flowsieve.plans import graph_features_sql, intake_sql, networks_sql
from flowsieve.plans.catalog import named_queries
from flowsieve.schema import PAYMENT_COLUMNS
from flowsieve.sources.store import StoredTable, VersionLog, read_table
from tests import awkward
from tests.support import (
    assert_same_rows,
    make_df,
    make_payment,
    run_sql,
    collect_sorted_tuples,
    write_table,
)

TABLES = awkward.generate_tables()


@pytest.fixture
def small_payments(tmp_path):
    """Two components: in a, a clean payment follows a flagged one on the same edge; b's only flag has an invalid time."""
    rows = [
        make_payment(1, "a1", "a2", label=1),
        make_payment(2, "a2", "a3", label=1, txn_date="2024-03-02"),
        make_payment(3, "a1", "a2"),
        make_payment(4, "b1", "b2", label=1, txn_time="99:00:00"),
    ]
    return write_table(tmp_path / "payments.parquet", "payments", rows)


def write_overlapping_batches(tmp_path, table_name):
    """Write a table as two overlapping, out-of-order batches and return their paths, repeating the first at the end."""
    rows = TABLES[table_name]
    batches = rows[len(rows) // 3 :], rows[: len(rows) // 2]
    paths = [
        write_table(tmp_path / f"{i}.parquet", table_name, batch)
        for i, batch in enumerate(batches)
    ]
    return [*paths, paths[0]]


def test_top_components_includes_ties(spark):
    rows = [("a", 5, 2), ("b", 3, 1), ("c", 3, 0), ("d", 1, 0), ("e", 2, 1)]
    components = spark.createDataFrame(
        rows, "component_id string, node_count long, flagged_count long"
    )
    assert collect_sorted_tuples(
        top_components(components, 2), "component_id", "size_rank"
    ) == [("a", 1), ("b", 2), ("c", 2)]
    assert [top_components(components, n).count() for n in (1, 3, 4, 99)] == [
        1,
        3,
        4,
        5,
    ]
    assert collect_sorted_tuples(compute_summary_stats(components, 2)) == [
        (14, 5, 4, 3, 3, 3, 1)
    ]
    with pytest.raises(ValueError, match="n must be at least 1"):
        top_components(components, 0)


def test_triage_publishes_consistent_tables(spark, awkward_data, tmp_path):
    triage_exports(
        spark,
        f"{awkward_data}/export_lines.parquet",
        str(tmp_path),
        n=2,
        source_format="lines",
    )
    payments, quarantine, components, top, flagged, (summary,) = (
        read_table(spark, f"{tmp_path}/{name}").collect()
        for name in (
            "payments",
            "quarantine",
            "components",
            "top_components",
            "flagged_components",
            "summary",
        )
    )
    assert len(payments) + len(quarantine) == sum(
        line["line_no"] > 1 for line in TABLES["export_lines"]
    )
    assert (summary.component_count, summary.flagged_components) == (
        len(components),
        len(flagged),
    )
    assert (summary.top_components, summary.top_flagged_count) == (
        len(top),
        sum(row.flagged_count for row in top),
    )
    counts = [
        row.flagged_count
        for row in sorted(flagged, key=lambda row: row.flagged_position)
    ]
    assert counts == sorted(counts, reverse=True) and sum(counts) == sum(
        row.label for row in payments
    )


@pytest.mark.parametrize(
    ("policy", "flagged"), [("last", ["a2", "a3"]), ("any", ["a1", "a2", "a3"])]
)
def test_export_subgraph_defaults_to_most_flagged_component(
    spark, small_payments, tmp_path, policy, flagged
):
    subgraphs = export_subgraph(spark, small_payments, str(tmp_path), policy=policy)
    assert collect_sorted_tuples(subgraphs["flagged"].nodes, "account") == [
        (account,) for account in flagged
    ]
    (summary,) = read_table(spark, f"{tmp_path}/summary").toArrow().to_pylist()
    assert (summary["node_count"], summary["edge_count"], summary["flagged_edges"]) == (
        3,
        2,
        len(flagged) - 1,
    )
    assert summary["first_flagged"] == datetime(2024, 3, 1, 9, tzinfo=UTC)
    assert summary["last_flagged"] == datetime(2024, 3, 2, 9, tzinfo=UTC)


def test_export_subgraph_by_component_number(spark, small_payments, tmp_path):
    subgraphs = export_subgraph(spark, small_payments, str(tmp_path), 2)
    assert collect_sorted_tuples(subgraphs["full"].edges, "src", "dst") == [
        ("b1", "b2")
    ]
    assert export_subgraph(spark, small_payments, str(tmp_path), 3)[
        "full"
    ].nodes.isEmpty()
    with pytest.raises(ValueError, match="component_no must be at least 1"):
        export_subgraph(spark, small_payments, str(tmp_path), 0)


def test_export_flagged_graph_lists_accounts_on_flagged_edges(
    spark, small_payments, tmp_path
):
    export_flagged_graph(spark, small_payments, str(tmp_path))
    flagged_accounts = read_table(spark, f"{tmp_path}/flagged_accounts")
    assert collect_sorted_tuples(flagged_accounts) == [
        ("a2", "a1"),
        ("a3", "a1"),
        ("b1", "b1"),
        ("b2", "b1"),
    ]


def test_merge_feed_is_independent_of_batching(spark, awkward_data, tmp_path):
    updates.store_history(spark, f"{awkward_data}/payments.parquet", str(tmp_path))
    for batch in write_overlapping_batches(tmp_path, "payment_feed"):
        merged = updates.merge_feed(spark, batch, str(tmp_path))
    expected = run_sql(intake_sql.MERGED_PAYMENTS, awkward_data).select(PAYMENT_COLUMNS)
    assert_same_rows(merged.select(*PAYMENT_COLUMNS), expected)


def test_first_merge_does_not_rewrite_large_history(spark, tmp_path, tiny_tasks):
    history_path = write_table(
        tmp_path / "known.parquet",
        "payments",
        [make_payment(i, "a", "b") for i in range(100)],
    )
    batch_path = write_table(
        tmp_path / "delivered.parquet", "payments", [make_payment(100, "a", "c")]
    )
    updates.store_history(spark, history_path, str(tmp_path))
    assert updates.merge_feed(spark, batch_path, str(tmp_path)).count() == 101
    assert len(list(tmp_path.glob("payments/*-full*"))) == 1


def test_apply_reviews_is_independent_of_batching(spark, awkward_data, tmp_path):
    history = updates.store_history(
        spark, f"{awkward_data}/payments.parquet", str(tmp_path)
    )
    for batch in write_overlapping_batches(tmp_path, "label_reviews"):
        relabelled = updates.apply_reviews(spark, batch, str(tmp_path))
    expected = run_sql(intake_sql.REVIEWED_LABELS, awkward_data).drop_columns(
        "is_changed"
    )
    assert_same_rows(relabelled.select(expected.column_names), expected)
    assert_same_rows(
        *(df.select(*PAYMENT_COLUMNS).drop("label") for df in (relabelled, history))
    )
    rejected = collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/unusable_reviews"), "reason", "txn_id", "label"
    )
    assert {label for reason, _, label in rejected if reason == "bad_label"} == {
        None,
        2,
    }
    assert {
        txn_id for reason, txn_id, _ in rejected if reason == "unknown_payment"
    } == {999_999}


def test_review_is_preserved_on_redelivery_and_reset_when_payment_changes(
    spark, small_payments, tmp_path
):
    feed_rows = [
        make_payment(3, "a1", "a2"),
        make_payment(9, "x", "y", amount=float("nan")),
        make_payment(10, "x", "z"),
    ]
    reviews = [
        {"review_id": row["txn_id"], "txn_id": row["txn_id"], "label": 1}
        for row in feed_rows
    ]
    output_dir = f"{tmp_path}/out"
    updates.store_history(spark, small_payments, output_dir)
    updates.merge_feed(
        spark,
        write_table(tmp_path / "first.parquet", "payments", feed_rows[1:]),
        output_dir,
    )
    updates.apply_reviews(
        spark,
        write_table(tmp_path / "reviews.parquet", "label_reviews", reviews),
        output_dir,
    )
    feed_rows[2]["amount"] = 11.0
    merged = updates.merge_feed(
        spark,
        write_table(tmp_path / "again.parquet", "payments", feed_rows),
        output_dir,
    )
    assert collect_sorted_tuples(
        merged.filter("merge_action != 'kept'"), "txn_id", "label", "review_id"
    ) == [
        (3, 1, 3),
        (9, 1, 9),
        (10, 0, None),
    ]


def test_update_components_is_independent_of_batching(spark, awkward_data, tmp_path):
    updates.store_components(spark, f"{awkward_data}/payments.parquet", str(tmp_path))
    for batch in write_overlapping_batches(tmp_path, "payment_feed"):
        assignment = updates.update_components(spark, batch, str(tmp_path))
    assert_same_rows(
        assignment,
        run_sql(networks_sql.MERGED_COMPONENTS, awkward_data).drop_columns(
            "old_component_id"
        ),
    )


def test_update_account_features_is_independent_of_batching(
    spark, awkward_data, tmp_path
):
    updates.store_account_features(
        spark, f"{awkward_data}/payments.parquet", str(tmp_path)
    )
    for batch in write_overlapping_batches(tmp_path, "payment_feed"):
        refreshed = updates.update_account_features(spark, batch, str(tmp_path))
    expected = run_sql(graph_features_sql.REFRESHED_FEATURES, awkward_data)
    assert_same_rows(refreshed.select(expected.column_names), expected)


def test_links_by_sender_stores_repeated_payments_as_one_row(spark, tmp_path):
    feature_store = updates.StoredFeatures(spark, str(tmp_path))
    feature_store.replace(
        make_df(spark, (make_payment(i, "a", "b") for i in range(50)))
    )
    for _ in range(2):
        feature_store.merge(
            make_df(spark, [make_payment(7, "a", "x"), make_payment(50, "a", "b")])
        )
    assert collect_sorted_tuples(
        feature_store.features.read(), "account", "degree", "is_refreshed"
    ) == [("a", 51, True), ("b", 51, True)]
    assert read_table(spark, f"{tmp_path}/links_by_sender").count() == 2


def test_cli_runs_queries_and_streams(spark, awkward_data, tmp_path):
    query_args = [
        "--name",
        "monitor_auc",
        "--data-dir",
        awkward_data,
        "--file-format",
        "json",
    ]
    cli.main(["run-query", *query_args, "--output", f"{tmp_path}/areas"])
    assert spark.read.json(VersionLog(spark, f"{tmp_path}/areas").latest()).count() == 5

    cli.main(
        [
            "land-feed",
            "--feed",
            f"{awkward_data}/payment_feed.parquet",
            "--output",
            str(tmp_path),
        ]
    )
    ingested_count = sum(
        StoredTable(spark, f"{tmp_path}/{name}").read().count()
        for name in ("payments", "quarantine")
    )
    assert ingested_count == len({row["txn_id"] for row in TABLES["payment_feed"]})


def test_cli_exits_with_one_line_error_on_invalid_argument(spark):
    with pytest.raises(SystemExit, match="^flowsieve: n must be at least 1, not 0$"):
        cli.main(
            [
                "triage-exports",
                "--source",
                "unread",
                "--output",
                "unwritten",
                "--n",
                "0",
            ]
        )


def test_all_jobs_and_queries_have_docstrings():
    assert all(function.__doc__ for function in (*cli.JOBS, *named_queries().values()))
