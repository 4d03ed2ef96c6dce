"""Command-line interface: ``python -m holdfast JOB --option value ...`` runs one batch or streaming job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.plans import evaluate, explore, ingest, predict, refresh, study, train
from holdfast.streaming import exports, monitoring, scoring


class Job(NamedTuple):
    """A job entry point that takes a SparkSession, with its required paths and optional settings."""

    run: Callable
    paths: Sequence[str]
    settings: Sequence[str] = ()


JOBS = {
    "ingest": Job(ingest.ingest_exports, ["source", "output"]),
    "merge": Job(ingest.merge_exports, ["snapshot", "source", "output"]),
    "prepare": Job(
        ingest.prepare_training_data, ["source", "output"], ["test_share", "seed"]
    ),
    "profile-csv": Job(explore.profile_csv, ["source", "output"]),
    "profile-raw": Job(explore.profile_raw, ["source", "output"]),
    "profile-clean": Job(explore.profile_clean, ["source", "output"]),
    "baseline": Job(train.fit_baseline, ["source", "output"]),
    "train": Job(train.train_and_select, ["source", "model", "output"], ["select_by"]),
    "retrain": Job(train.retrain, ["source", "model"]),
    "refresh": Job(refresh.refresh_model, ["snapshot", "source", "model", "output"]),
    "next-version": Job(train.next_logistic_version, ["source", "terms", "output"]),
    "evaluate": Job(evaluate.evaluate_tuned_models, ["source", "output"]),
    "compare": Job(
        evaluate.compare_logged_models,
        ["holdout_scores", "fold_scores", "grid_points", "output"],
    ),
    "study": Job(study.run_study, ["source", "output"]),
    "predict": Job(predict.predict_messages, ["source", "model", "output"]),
    "score": Job(predict.score_customers, ["source", "model", "output"]),
    "serve-requests": Job(
        scoring.serve_requests, ["source", "model", "output"], ["interval"]
    ),
    "serve-messages": Job(
        scoring.serve_messages, ["source", "model", "output"], ["interval"]
    ),
    "track-current-risk": Job(
        scoring.track_current_risk, ["source", "model", "output"], ["interval"]
    ),
    "track-daily-risk": Job(
        monitoring.track_daily_risk, ["source", "model", "output"], ["interval"]
    ),
    "track-violations": Job(
        monitoring.track_violations, ["source", "output"], ["interval"]
    ),
    "track-export-rates": Job(
        exports.track_export_rates, ["source", "output"], ["interval"]
    ),
}

_SETTING_ARGUMENTS = {
    "test_share": {"type": float, "help": "the share of rows in the test set"},
    "seed": {"type": int, "help": "the seed of the split"},
    "select_by": {
        "choices": ["roc_auc", "cv_roc_auc", "recall", "f1"],
        "help": "the figure that picks the winner",
    },
    "interval": {
        "help": "keep running with a batch this often, like '1 minute'; otherwise stop when caught up"
    },
}

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    spark = (
        SparkSession.builder.appName(f"holdfast {job_name}")
        .config(map=_SESSION_SETTINGS)
        .getOrCreate()
    )
    result = JOBS[job_name].run(spark, **options)
    if isinstance(result, dict):
        result = result["summary"]
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Customer-churn analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job.run).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for path in job.paths:
            subparser.add_argument(_to_cli_flag(path), required=True, metavar="PATH")
        for setting in job.settings:
            subparser.add_argument(
                _to_cli_flag(setting),
                default=argparse.SUPPRESS,
                **_SETTING_ARGUMENTS[setting],
            )
    return parser


def _to_cli_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")
