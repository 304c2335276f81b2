"""Command-line interface: ``python -m holdfast JOB --option value ...``. Options map to the job's parameters."""

import argparse
import inspect
import logging
import time
import typing
from collections.abc import Sequence
from datetime import date

from holdfast.models.balance import MissingLabelError
from holdfast.operators.validation import ValidationFailed
from holdfast.plans import (
    audit,
    cleaning,
    integration,
    monitoring,
    profiling,
    retraining,
    risk_list,
    scoring,
    synthetic,
    training,
)
from holdfast.session import build_session
from holdfast.sources import reports
from holdfast.sources.workspace import scratch_space
from holdfast.streaming import predictions, requests, uploads

logger = logging.getLogger("holdfast")

JOBS = {
    "ingest": integration.ingest_raw_file,
    "combine": integration.combine_sources,
    "profile": profiling.profile_raw_file,
    "clean": cleaning.clean_raw_file,
    "report-quality": cleaning.report_data_quality,
    "damage": synthetic.build_faulty_file,
    "score-cleaning": synthetic.score_cleaning,
    "training-history": synthetic.build_training_history,
    "train-logistic": training.train_logistic,
    "train-trees": training.train_trees,
    "train-with-parity": training.train_with_parity,
    "tune-logistic": training.tune_logistic,
    "train-and-promote": training.train_and_promote,
    "log-candidates": training.log_candidates,
    "promote-candidate": training.promote_candidate,
    "retrain": retraining.retrain_on_outcomes,
    "audit": audit.explain_and_audit,
    "compare-models": audit.compare_models,
    "explain-pairs": scoring.explain_pairs,
    "fit-parity-rules": scoring.fit_rules_for_model,
    "list-reports": reports.inventory,
    "risk-list": risk_list.build_risk_list,
    "score-records": scoring.score_records,
    "score-requests": scoring.score_requests,
    "score-employees": scoring.score_employees,
    "score-with-rules": scoring.score_with_rules,
    "monitor": monitoring.monitor_production,
    "drift": monitoring.report_drift,
    "gate-uploads": monitoring.gate_uploads,
    "stream-requests": requests.score_arriving_requests,
    "stream-drift": uploads.update_monthly_drift,
    "stream-missing-rates": uploads.update_missing_rates,
    "stream-current-risk": predictions.update_current_risk,
    "stream-selection-rates": predictions.update_selection_rates,
}


def _get_argparse_options(annotation: typing.Any) -> dict[str, typing.Any]:
    """Return the ``add_argument`` options for a parameter's type annotation."""
    type_args = typing.get_args(annotation)
    if typing.get_origin(annotation) is typing.Literal:
        return {"choices": type_args}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation is date:
        return {"type": date.fromisoformat}
    return {"type": type_args[0] if type_args else annotation}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Employee-retention analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="N",
        help="print the first N rows of the result",
    )
    parser.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep repeating the job, with this pause",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            is_required = parameter.default is inspect.Parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=is_required,
                default=argparse.SUPPRESS,
                help=None if is_required else f"default: {parameter.default}",
                **_get_argparse_options(parameter.annotation),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit status 1 on invalid input, so that a scheduler can detect the failure."""
    options = vars(build_parser().parse_args(argv))
    job, master, n_preview_rows, sleep_seconds = (
        options.pop(name) for name in ("job", "master", "show", "every")
    )
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(f"holdfast {job}", master, spark_conf)
    while True:
        try:
            with scratch_space(spark):
                result = JOBS[job](spark, **options)
                if n_preview_rows:
                    result.show(n_preview_rows, truncate=False)
        except (
            ValidationFailed,
            MissingLabelError,
            FileNotFoundError,
            FileExistsError,
        ) as error:
            logger.error("%s", error)
            return 1
        if sleep_seconds is None:
            return 0
        time.sleep(sleep_seconds)
