"""Command-line interface with one subcommand per job, generated from the job's signature and docstring."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flowsieve.arguments import InputError
from flowsieve.jobs import (
    experiments,
    features,
    ingest,
    insight,
    monitors,
    retraining,
    scoring,
    triage,
    updates,
)
from flowsieve.models.classifiers import ESTIMATORS
from flowsieve.models.encoding import FEATURE_SETS
from flowsieve.operators.edges import EDGE_POLICIES
from flowsieve.plans.catalog import named_queries
from flowsieve.session import session_builder
from flowsieve.sources.exports import EXPORT_FORMATS
from flowsieve.sources.reports import REPORT_FORMATS, write_report
from flowsieve.streaming import alerts, tables
from flowsieve.streaming.feed import Feed


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Run a named query on a data directory and write the result."""
    return write_report(named_queries()[name](spark, data_dir), output, file_format)


JOBS: tuple[Callable, ...] = (
    ingest.ingest_csv,
    ingest.ingest_csv_files,
    triage.triage_exports,
    triage.export_subgraph,
    triage.export_flagged_graph,
    features.write_features,
    experiments.split_by_time,
    experiments.run_experiment,
    experiments.time_models,
    experiments.compare_feature_sets,
    experiments.walk_forward,
    experiments.validate_across_networks,
    experiments.tune_depth,
    insight.report_detection,
    insight.explain_scores,
    retraining.retrain_and_promote,
    scoring.train_detector,
    scoring.score_transactions,
    scoring.alerts_from_exports,
    monitors.report_monitors,
    updates.store_history,
    updates.merge_feed,
    updates.apply_reviews,
    updates.store_components,
    updates.update_components,
    updates.store_account_features,
    updates.update_account_features,
    tables.land_feed,
    tables.track_components,
    tables.track_degrees,
    tables.track_edges,
    tables.track_days,
    alerts.alert_on_feed,
    alerts.score_feed,
    run_query,
)

# Keyed by parameter name, which has the same meaning in every job.
OPTIONS: dict[str, dict] = {
    "source": {"help": "location of the input"},
    "output": {"help": "location under which the results are published"},
    "history": {"help": "location of the stored payments"},
    "deliveries": {"help": "location of the delivered payments"},
    "reviews": {"help": "location of the label reviews"},
    "by": {"help": "the column to report by"},
    "detector": {"help": "output location of train-detector"},
    "feed": {"help": "Parquet file, or folder in which such files arrive"},
    "source_format": {
        "choices": EXPORT_FORMATS,
        "help": "CSV files, or a Parquet table of their lines",
    },
    "n": {"type": int, "help": "how many of the largest networks to report"},
    "component_no": {"type": int, "help": "number of the network, from 1"},
    "policy": {
        "choices": EDGE_POLICIES,
        "help": "whether an edge's last payment or any payment flags it",
    },
    "by_month": {"action": "store_true", "help": "partition the table by month"},
    "estimate": {
        "action": "store_true",
        "help": "estimate centrality where exact values are too costly",
    },
    "feature_set": {"choices": list(FEATURE_SETS), "help": "what the models see"},
    "leak_free": {
        "action": "store_true",
        "help": "build graph features from the training period only",
    },
    "enriched": {
        "action": "store_true",
        "help": "the source already has the graph features",
    },
    "model": {"choices": list(ESTIMATORS), "help": "the classifier to train"},
    "folds": {"type": int, "help": "number of test sets"},
    "depths": {"type": int, "nargs": "+", "help": "the depths to compare"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "data_dir": {"help": "folder that holds the tables as <table>.parquet"},
    "file_format": {"choices": REPORT_FORMATS, "help": "format of the result"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flowsieve", description="Anti-money-laundering jobs on payment networks."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=description
        )
        command.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            is_required = parameter.default is parameter.empty
            kwargs = (
                {"required": True} if is_required else {"default": parameter.default}
            )
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **kwargs,
                **OPTIONS[parameter.name],
            )
            if parameter.name == "feed":
                command.add_argument(
                    "--files-per-batch",
                    type=int,
                    help="most files to take in one batch",
                )
                command.add_argument(
                    "--poll-seconds",
                    type=int,
                    help="keep watching the feed at this interval",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    if "feed" in args:
        args["feed"] = Feed(
            args["feed"], args.pop("files_per_batch"), args.pop("poll_seconds")
        )
    job = args.pop("job")
    try:
        job(session_builder(f"flowsieve {job.__name__}").getOrCreate(), **args)
    except (InputError, FileNotFoundError) as error:
        raise SystemExit(f"flowsieve: {error}") from None
