"""Command-line interface. Each job is exposed as a subcommand, with options generated from its parameters."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmart.catalog import QUERIES
from reelmart.plans import (
    backfill,
    channel_refresh,
    channel_upkeep,
    housekeeping,
    scheduled_load,
    video_load,
    warehouse_build,
)
from reelmart.session import build_session
from reelmart.sources.commits import ConcurrentWriteError
from reelmart.sources.readers import MissingColumnError
from reelmart.sources.tables import Table
from reelmart.streaming import channels, responses, videos

MAX_DISPLAY_ROWS = 20


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_table: str | None = None
) -> DataFrame:
    """Run a built-in query against a snapshot directory, optionally writing the result to a table."""
    df = QUERIES[name](spark, data_dir)
    return Table(spark, output_table).replace(df).read() if output_table else df


COMMANDS: dict[str, Callable[..., Any]] = {
    "load-videos": video_load.load_videos,
    "store-waiting-videos": video_load.store_waiting_videos,
    "backfill-videos": backfill.backfill_videos,
    "load-runs": scheduled_load.load_scheduled_runs,
    "quarantine-responses": scheduled_load.quarantine_responses,
    "repair-videos": video_load.repair_videos,
    "refresh-channels": channel_refresh.refresh_channels,
    "store-waiting-channels": channel_refresh.store_waiting_channels,
    "clean-up-channels": channel_upkeep.clean_up_channels,
    "export-channels": channel_upkeep.export_channels,
    "monitor-channels": channel_upkeep.monitor_channels,
    "build-warehouse": warehouse_build.build_warehouse,
    "build-warehouse-from-database": warehouse_build.build_warehouse_from_database,
    "check-warehouse": warehouse_build.check_warehouse,
    "reconcile-warehouse": warehouse_build.reconcile_warehouse,
    "check-freshness": QUERIES["source_freshness"],
    "daily-cycle": warehouse_build.run_daily_cycle,
    "reload-month": warehouse_build.reload_month,
    "update-channel-days": warehouse_build.update_channel_days,
    "stream-videos": videos.ingest_videos,
    "stream-category-mart": videos.maintain_category_mart,
    "stream-tier-alerts": videos.raise_tier_alerts,
    "stream-channels": channels.upsert_channels,
    "stream-search-results": responses.enrich_search_results,
    "stream-response-health": responses.watch_response_health,
    "adopt-files": housekeeping.adopt_files,
    "compact-table": housekeeping.compact_table,
    "list-unused-folders": housekeeping.list_unused_folders,
    "query": run_query,
}

_TYPE_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if data tests fail, 2 on a table or file error."""
    options = vars(_build_parser().parse_args(argv))
    if options["command"] == "list-queries":
        for name, query in QUERIES.items():
            print(f"{name:28}{_get_doc_summary(query)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    try:
        _show_result(
            _call_with_options(
                COMMANDS[options["command"]],
                {**options, "spark": build_session(options["master"])},
            )
        )
    except warehouse_build.DataTestsFailed as exc:
        print(f"Data tests failed: {exc}", file=sys.stderr)
        return 1
    except (
        FileNotFoundError,
        FileExistsError,
        MissingColumnError,
        ConcurrentWriteError,
    ) as exc:
        print(f"reelmart: {exc}", file=sys.stderr)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelmart", description="Video and channel metadata jobs on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, like local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        _add_options(
            subparsers.add_parser(
                name, help=_get_doc_summary(job), description=inspect.getdoc(job)
            ),
            job,
        )
    subparsers.add_parser("list-queries", help="List the ready-made queries.")
    return parser


def _add_options(parser: argparse.ArgumentParser, target: Callable[..., Any]) -> None:
    for name, param_type, default in _get_parameters(target):
        flag = "--" + name.replace("_", "-")
        if param_type is SparkSession:
            continue
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif name == "as_of":
            parser.add_argument(
                flag,
                type=_TYPE_PARSERS[param_type],
                default=datetime.now(timezone.utc),
                help="default: now",
            )
        elif name == "name":
            parser.add_argument(
                name, choices=QUERIES, metavar="NAME", help="see list-queries"
            )
        else:
            required = default is inspect.Parameter.empty
            help_text = None if required or default is None else f"default: {default}"
            parser.add_argument(
                flag,
                type=_TYPE_PARSERS.get(param_type, param_type),
                required=required,
                default=default,
                help=help_text,
            )


def _call_with_options(target: Callable[..., Any], options: dict[str, Any]) -> Any:
    kwargs = {
        name: (
            _call_with_options(param_type, options)
            if dataclasses.is_dataclass(param_type)
            else options[name]
        )
        for name, param_type, _ in _get_parameters(target)
    }
    return target(**kwargs)


def _get_parameters(target: Callable[..., Any]) -> list[tuple[str, type, Any]]:
    """Return each parameter's name, type and default, unwrapping `X | None` to `X`."""
    type_hints = typing.get_type_hints(target)
    return [
        (
            name,
            next(iter(typing.get_args(type_hints[name])), type_hints[name]),
            parameter.default,
        )
        for name, parameter in inspect.signature(target).parameters.items()
    ]


def _get_doc_summary(func: Callable[..., Any]) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _show_result(result: Any, label: str = "") -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        print(label)
        result.show(MAX_DISPLAY_ROWS, truncate=40)
    elif dataclasses.is_dataclass(result):
        for name, value in vars(result).items():
            _show_result(value, f"{name}: ")
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(f"{label}{result}")
