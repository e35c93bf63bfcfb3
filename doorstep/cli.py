"""The command line: ``python -m doorstep --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

import yaml
from pyspark.sql import DataFrame

from doorstep.plans.business import jobs as business_jobs
from doorstep.plans.business import queries as business
from doorstep.plans.evaluation import jobs as evaluation_jobs
from doorstep.plans.evaluation import queries as evaluation
from doorstep.plans.explanation import jobs as explanation_jobs
from doorstep.plans.explanation import queries as explanation
from doorstep.plans.exploration import jobs as exploration_jobs
from doorstep.plans.exploration import queries as exploration
from doorstep.plans.ingestion import jobs as ingestion
from doorstep.plans.ingestion import loads
from doorstep.plans.preparation import queries as preparation
from doorstep.plans.training import analysis, experiments, retraining, tuning
from doorstep.plans.training import jobs as training_jobs
from doorstep.plans.training import queries as training
from doorstep.plans.training.run import STAGES, ModellingRun
from doorstep.session import build_session
from doorstep.settings import DEFAULT_PARAMETERS, MODELS, Parameters, apply_overrides
from doorstep.sources import files
from doorstep.sources.tables import read_table, store_parquet
from doorstep.streaming.area_board import AreaBoard
from doorstep.streaming.conditions import ConditionsSummary
from doorstep.streaming.courier_trend import CourierTrend
from doorstep.streaming.feeds import AVAILABLE_NOW, Pace
from doorstep.streaming.intake import DeliveryIntake
from doorstep.streaming.model_error import ModelErrorTracker
from doorstep.streaming.scoring import RequestScoring

_QUERY_MODULES = {
    "business": (business, business_jobs),
    "ingestion": (ingestion, loads),
    "preparation": (preparation,),
    "exploration": (exploration, exploration_jobs),
    "training": (training, tuning, experiments, training_jobs, analysis, retraining),
    "evaluation": (evaluation, evaluation_jobs),
    "explanation": (explanation, explanation_jobs),
}

# Streaming job: its class, the feeds that it reads, and the fixed table that it looks rows up in.
_STREAMING_JOBS = {
    "intake": (DeliveryIntake, ["deliveries"], None),
    "area-board": (AreaBoard, ["deliveries"], None),
    "courier-trend": (CourierTrend, ["deliveries"], "delivery_persons"),
    "conditions": (ConditionsSummary, ["deliveries", "food_orders"], "restaurants"),
    "model-error": (ModelErrorTracker, ["logged_predictions"], "delivery_times"),
    "scoring": (RequestScoring, ["eta_requests"], None),
}


def discover_queries(area: str) -> dict[str, Callable[..., DataFrame]]:
    """An area's public functions that need nothing but a session and an input folder."""

    def required(function: Callable) -> list[str]:
        parameters = inspect.signature(function).parameters.values()
        return [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]

    return {
        name: function
        for module in _QUERY_MODULES[area]
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and required(function) == ["spark", "input_dir"]
    }


QUERIES = {
    name: query
    for area in _QUERY_MODULES
    for name, query in discover_queries(area).items()
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="doorstep", description="Delivery-time analytics"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(name: str, command: Callable) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add("list", _list)

    run = add("run", _run)
    run.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of those that 'list' shows"
    )
    run.add_argument("--input", required=True, help="folder of source tables")
    run.add_argument("--output", help="folder to write to")
    run.add_argument(
        "--as-of", type=date.fromisoformat, help="report date (default: today)"
    )
    run.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    run.add_argument(
        "--model", choices=MODELS, help="for the queries that can use any model"
    )

    train = add("train", _train)
    train.add_argument(
        "--input", help="folder of source tables; optional once inputs are prepared"
    )
    train.add_argument("--output", required=True, help="folder of the run")
    train.add_argument(
        "--first", choices=STAGES, default=STAGES[0], help="stage to start at"
    )
    train.add_argument(
        "--last", choices=STAGES, default=STAGES[-1], help="stage to end with"
    )
    train.add_argument(
        "--models", nargs="+", choices=MODELS, default=MODELS, metavar="MODEL"
    )
    train.add_argument(
        "--redo", action="store_true", help="redo these stages even if up to date"
    )

    tune = add("tune", _tune)
    tune.add_argument("--input", required=True, help="folder of source tables")
    tune.add_argument("--output", required=True, help="folder to write the reports to")
    tune.add_argument("--models", nargs="+", choices=tuning.SWEEPS, metavar="MODEL")
    tune.add_argument(
        "--sweeps", type=_yaml, help="YAML file of values by model and setting"
    )

    analyze = add("analyze", _analyze)
    analyze.add_argument("--run", required=True, help="folder of a finished run")
    analyze.add_argument(
        "--output", required=True, help="folder to write the reports to"
    )

    score = add("score", _score)
    score.add_argument("--input", required=True, help="folder that holds eta_requests")
    score.add_argument("--model", required=True, help="folder of a saved model")
    score.add_argument(
        "--output", required=True, help="folder to write the responses to"
    )

    stream = add("stream", _stream)
    stream.add_argument("name", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--feeds", required=True, help="folder with a folder of files per table"
    )
    stream.add_argument(
        "--output", required=True, help="folder of the job's tables and progress"
    )
    stream.add_argument(
        "--input", help="folder of fixed tables, for the jobs that look rows up"
    )
    stream.add_argument("--model", help="folder of a saved model, for scoring")
    stream.add_argument(
        "--interval", help="keep running, with a batch this often, e.g. '1 minute'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
    )

    for subparser in (run, train, tune):
        subparser.add_argument(
            "--parameters",
            type=_parameters,
            default=DEFAULT_PARAMETERS,
            help="YAML file of changed settings",
        )
    run.set_defaults(parameters=None)
    return parser


def _yaml(path: str) -> dict:
    try:
        return yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
    except (OSError, ValueError, yaml.YAMLError) as problem:
        raise argparse.ArgumentTypeError(str(problem)) from problem


def _parameters(path: str) -> Parameters:
    try:
        return apply_overrides(DEFAULT_PARAMETERS, _yaml(path))
    except (ValueError, TypeError) as problem:
        raise argparse.ArgumentTypeError(str(problem)) from problem


def _list(_: argparse.Namespace) -> None:
    """Name and describe the queries and jobs."""
    for area in _QUERY_MODULES:
        print(area)
        for name, query in discover_queries(area).items():
            print(f"  {name}\n      {query.__doc__.splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a query or job, and print the start of its result."""
    query = QUERIES[arguments.name]
    accepted = inspect.signature(query).parameters
    options = {"output_dir": arguments.output, "as_of": arguments.as_of}
    if arguments.parameters:
        if not {"parameters", "columns"} & set(accepted):
            raise SystemExit(f"{arguments.name} takes no --parameters")
        options |= {
            "parameters": arguments.parameters,
            "columns": arguments.parameters.columns,
        }
    if arguments.model:
        if "model" not in accepted:
            raise SystemExit(f"{arguments.name} takes no --model")
        options["model"] = arguments.model
    options = {name: value for name, value in options.items() if name in accepted}
    result = query(build_session(), arguments.input, **options)
    if arguments.output and "output_dir" not in accepted:
        result = store_parquet(result, files.join(arguments.output, arguments.name))
    result.show(arguments.show)


def _train(arguments: argparse.Namespace) -> None:
    """Start or resume a modelling run, or some of its stages."""
    run = ModellingRun(
        build_session(),
        arguments.input,
        arguments.output,
        arguments.parameters,
        arguments.models,
    )
    run.run(arguments.first, arguments.last, resume=not arguments.redo)
    print("fitted:", ", ".join(run.fitted) or "nothing")
    if arguments.last == STAGES[-1]:
        run.summary().orderBy("dataset", "metric").show()


def _tune(arguments: argparse.Namespace) -> None:
    """Sweep and cross-validate model settings around the given parameters."""
    sweeps = arguments.sweeps or tuning.SWEEPS
    chosen = {
        model: sweeps.get(model) or tuning.SWEEPS[model]
        for model in arguments.models or []
    }
    curves = tuning.write_tuning_report(
        build_session(),
        arguments.input,
        arguments.output,
        arguments.parameters,
        chosen or sweeps,
    )
    curves.filter("is_best").orderBy("model", "param").show()


def _analyze(arguments: argparse.Namespace) -> None:
    """Report on the errors and effects of a finished run's models."""
    reports = analysis.write_run_analysis(
        build_session(), arguments.run, arguments.output
    )
    reports["segment_error_report"].orderBy("feature", "place").show()


def _score(arguments: argparse.Namespace) -> None:
    """Answer the prediction requests with a saved model."""
    responses = training.score_requests(
        build_session(), arguments.input, arguments.model, arguments.output
    )
    responses.groupBy("status").count().show()


def _stream(arguments: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job_class, feeds, lookup = _STREAMING_JOBS[arguments.name]
    if lookup and not arguments.input:
        raise SystemExit(f"{arguments.name} needs --input, for {lookup}")
    if job_class is RequestScoring and not arguments.model:
        raise SystemExit(f"{arguments.name} needs --model")

    spark = build_session()
    needs = [arguments.model] if job_class is RequestScoring else []
    needs += [read_table(spark, arguments.input, lookup)] if lookup else []
    job = job_class(spark, arguments.output, *needs)
    pace = Pace(arguments.interval, arguments.files_per_batch)
    job.start(
        *(files.join(arguments.feeds, name) for name in feeds), pace
    ).awaitTermination()
    job.result().show()
