"""Command-line interface: `python -m riskweave COMMAND`."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskweave.models.catalog import BASE_MODELS, MODELS, configure_model
from riskweave.operators.rows import split_train_test
from riskweave.operators.sampling import DEFAULT_SEED
from riskweave.plans.features import build_feature_sets
from riskweave.plans.maintenance import ingest_raw_tables
from riskweave.plans.recipes import FEATURE_VERSIONS
from riskweave.plans.saved_stack import SavedStack
from riskweave.plans.stacking import BaseScores, stack_models
from riskweave.plans.training import compare_feature_versions, train_models
from riskweave.plans.workflow import raw_to_stacked_scores
from riskweave.queries.profiles import explore_raw_tables
from riskweave.queries.selection import sample_raw_tables
from riskweave.session import get_session
from riskweave.sources.predictions import PredictionFiles
from riskweave.sources.schemas import RAW_TABLES
from riskweave.sources.tables import read_tables

# Enough for any report that has one row per table, column or version.
_MAX_SHOWN_ROWS = 1000


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskweave").setLevel(logging.INFO)
    args.command(get_session(), args)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store raw CSV tables as typed Parquet, and show their control totals."""
    _show(ingest_raw_tables(spark, args.tables, args.work))


def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the type, missing values and categories of every raw column."""
    _show(explore_raw_tables(spark, args.tables).orderBy("table_name", "missing_rank"))


def _sample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the raw tables for a random sample of applicants, for trial runs."""
    _show(sample_raw_tables(spark, args.tables, args.work, args.size, args.seed))


def _build_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write feature sets."""
    build_feature_sets(spark, args.tables, args.work, args.versions)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cross-validate models on a saved feature set and write their predictions."""
    train_models(
        spark, args.work, args.version, args.models, _collect_settings(args), args.seed
    )


def _stack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stack saved predictions and write the final test scores."""
    stack_models(
        BaseScores.from_files(spark, args.work, args.version, args.models), args.work
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build features, train and stack, reusing previously completed stages."""
    raw_to_stacked_scores(
        spark,
        args.tables,
        args.work,
        args.version,
        args.models,
        _collect_settings(args),
        args.seed,
    )


def _fit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit features, models and stacker on the train applications, and save them."""
    tables = read_tables(spark, args.tables, RAW_TABLES)
    stack = SavedStack.fit(
        tables, args.version, args.models, _collect_settings(args), args.seed
    )
    stack.save(spark, args.work)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the test applications' scores from a saved stack, without training."""
    stack = SavedStack.load(spark, args.work, args.version)
    _, scores = split_train_test(
        stack.score(read_tables(spark, args.tables, RAW_TABLES))
    )
    PredictionFiles(args.work, args.version, "saved_stack").write_test(scores)


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show one model's ROC AUC on each feature version."""
    spec = configure_model(
        args.model, _collect_settings(args).get(args.model), args.seed
    )
    tables = read_tables(spark, args.tables, RAW_TABLES)
    _show(compare_feature_versions(tables, args.versions, spec))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query, and show the first rows or save the full result."""
    result = args.name(spark, args.tables)
    if args.save:
        result.write.parquet(args.save)
    else:
        _show(result)


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"riskweave.queries.{name}")
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"riskweave.queries has no {name}") from error


def _parse_setting(text: str) -> tuple[str, str, Any]:
    key, _, value = text.partition("=")
    model, _, name = key.partition(".")
    if model not in MODELS or not name or not value:
        raise argparse.ArgumentTypeError(
            f"expected MODEL.SETTING=VALUE with one of {[*MODELS]}"
        )
    return model, name, json.loads(value)


def _collect_settings(args: argparse.Namespace) -> dict[str, dict[str, Any]]:
    settings: dict[str, dict[str, Any]] = {}
    for model, name, value in args.set or []:
        settings.setdefault(model, {})[name] = value
    return settings


def _show(report: DataFrame) -> None:
    report.show(_MAX_SHOWN_ROWS, truncate=False)


_OPTIONS: dict[str, dict[str, Any]] = {
    "tables": {
        "required": True,
        "help": "folder of the raw tables, as Parquet or headed CSV",
    },
    "work": {
        "required": True,
        "help": "folder for feature sets, predictions and scores",
    },
    "version": {"default": "1.3", "help": "feature version (default: %(default)s)"},
    "versions": {
        "nargs": "+",
        "default": [*FEATURE_VERSIONS],
        "choices": FEATURE_VERSIONS,
    },
    "model": {"default": "deep_boosting", "choices": MODELS},
    "models": {
        "nargs": "+",
        "default": BASE_MODELS,
        "help": f"default: {' '.join(BASE_MODELS)}",
    },
    "set": {
        "action": "append",
        "type": _parse_setting,
        "metavar": "MODEL.SETTING=VALUE",
        "help": "change a model's setting, such as deep_boosting.round_limit=200",
    },
    "name": {
        "required": True,
        "type": _resolve_query,
        "help": "such as profiles.class_balance",
    },
    "save": {"help": "new folder for the whole result, as Parquet"},
    "size": {
        "type": int,
        "default": 1000,
        "help": "number of applicants (default: %(default)s)",
    },
    "seed": {"type": int, "default": DEFAULT_SEED},
}
_COMMANDS = {
    "ingest": (_ingest, ["tables", "work"]),
    "explore": (_explore, ["tables"]),
    "sample": (_sample, ["tables", "work", "size", "seed"]),
    "build-features": (_build_features, ["tables", "work", "versions"]),
    "train": (_train, ["work", "version", "models", "set", "seed"]),
    "stack": (_stack, ["work", "version", "models"]),
    "run": (_run, ["tables", "work", "version", "models", "set", "seed"]),
    "fit": (_fit, ["tables", "work", "version", "models", "set", "seed"]),
    "score": (_score, ["tables", "work", "version"]),
    "compare": (_compare, ["tables", "versions", "model", "set", "seed"]),
    "query": (_query, ["name", "tables", "save"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskweave", description="Credit features and default scores."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser
