"""Command-line interface with one subcommand per job and options derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from faretide.jobs import (
    advise,
    classifier,
    collect,
    effects,
    fact,
    forecast,
    maintenance,
    merge_files,
    quality,
    refresh,
    reporting,
)
from faretide.plans.catalog import all_queries
from faretide.session import build_session
from faretide.sources.files import write_csv, write_parquet
from faretide.streaming import advice, folders, ingest


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query on a data directory, and show the first rows or save the result."""
    result = all_queries()[name](spark, data_dir)
    if output is None:
        result.show(truncate=False)
    elif output.endswith(".csv"):
        write_csv(result, output)
    else:
        write_parquet(result, output)


JOBS: dict[str, Callable[..., object]] = {
    "collect": collect.collect_snapshots,
    "merge-files": merge_files.merge_files,
    "build-fact": fact.build_fact_table,
    "publish": fact.publish_fact_table,
    "combine-sources": fact.combine_fare_sources,
    "store-fact": maintenance.store_fact_table,
    "merge-fares": maintenance.merge_new_fares,
    "replace-days": maintenance.replace_snapshot_days,
    "store-latest": maintenance.store_latest_fares,
    "upsert-latest": maintenance.upsert_latest_fares,
    "refresh": refresh.daily_refresh,
    "column-types": quality.export_column_types,
    "profile-raw": quality.profile_raw_fares,
    "profile": quality.export_profile,
    "reports": reporting.business_reports,
    "files-to-reports": reporting.files_to_reports,
    "route-overview": reporting.export_route_overview,
    "lead-time-curves": reporting.export_lead_time_curves,
    "alerts": reporting.export_price_alerts,
    "forecast": forecast.backtest_forecasts,
    "arima": forecast.backtest_arima,
    "compare-fitted": forecast.compare_fitted_forecasts,
    "price-effects": effects.export_price_effects,
    "clean-checks": classifier.clean_model_input,
    "split": classifier.export_time_split,
    "train": classifier.train_models,
    "score": classifier.score_fares,
    "evaluate": classifier.evaluate_saved_models,
    "advise": advise.advise_travellers,
    "stream-responses": ingest.stream_responses,
    "stream-files": ingest.stream_landed_files,
    "stream-fares": ingest.ingest_incremental,
    "stream-folder": folders.ingest_snapshot_folder,
    "apply-reruns": folders.apply_file_reruns,
    "stream-route-prices": advice.stream_route_prices,
    "stream-rule": advice.stream_rule_advice,
    "stream-model": advice.stream_model_advice,
    "query": run_query,
}


def _load_json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text("utf-8"))


_OPTION_BY_ANNOTATION = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[date]": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "nargs": "+",
    },
    # Read database options from a file to keep the password out of the process list.
    "Mapping[str, str]": {"type": _load_json_file, "metavar": "JSON_FILE"},
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option = dict(_OPTION_BY_ANNOTATION[parameter.annotation.removesuffix(" | None")])
    if parameter.default is parameter.empty:
        option["required"] = True
    else:
        option |= {"default": parameter.default, "help": "default: %(default)s"}
    if parameter.name == "name":
        option |= {
            "choices": list(all_queries()),
            "metavar": "QUERY",
            "help": "%(choices)s",
        }
    parser.add_argument("--" + parameter.name.replace("_", "-"), **option)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="faretide",
        description="Airfare analytics on Spark. An input is a Parquet path, a path that ends in "
        ".csv, or table:NAME.",
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("faretide").setLevel(logging.INFO)
    job = JOBS[arguments.pop("job")]
    master = arguments.pop("master")
    job(build_session(master), **arguments)
