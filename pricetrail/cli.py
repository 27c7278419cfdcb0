"""Command-line interface. Each command wraps a function and exposes its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricetrail.jobs import (
    car_table,
    catch_up,
    database,
    loading,
    maintenance,
    rate_archive,
    reloading,
    report,
    snapshot_archive,
    splice,
)
from pricetrail.models import training
from pricetrail.named_queries import discover_queries
from pricetrail.plans.dynamics import register_view
from pricetrail.session import build_session
from pricetrail.sources.bucket import Bucket
from pricetrail.sources.warehouse import Warehouse
from pricetrail.streaming import feeds, figures


def sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run Spark SQL on a warehouse's dim_cars, fact_cars and car_price_dynamics."""
    source = Warehouse.existing(spark, warehouse)
    history = source.history()
    dimension = source.dimension()
    history.createOrReplaceTempView("fact_cars")
    dimension.createOrReplaceTempView("dim_cars")
    register_view(history, dimension)
    return spark.sql(statement)


def scan_bucket(spark: SparkSession, snapshots: str) -> DataFrame:
    """Read all records from every object in a bucket and flag objects with no records."""
    return Bucket(spark, snapshots).read_all()


COMMANDS = (
    car_table.fill_cars,
    car_table.apply_changes,
    reloading.reload_catalog,
    reloading.reload_price_list,
    rate_archive.import_rates,
    rate_archive.archive_rates,
    maintenance.create_warehouse,
    loading.export_snapshot,
    loading.load_snapshot,
    loading.load_with_fallback,
    loading.run_night,
    loading.backfill,
    catch_up.catch_up,
    splice.splice_late_snapshots,
    snapshot_archive.archive_snapshots,
    maintenance.complete_dimension,
    maintenance.roll_back,
    maintenance.apply_retention,
    maintenance.restate_history,
    maintenance.write_compact_history,
    database.import_from_database,
    database.publish_to_database,
    database.load_into_database,
    report.build_report,
    report.refresh_report,
    feeds.watch_snapshots,
    feeds.watch_car_changes,
    feeds.watch_rate_documents,
    feeds.convert_arriving_rows,
    figures.watch_weekly_stats,
    figures.watch_monthly_report,
    figures.watch_price_alerts,
    training.learn_fair_prices,
    training.learn_delisting_risk,
    training.learn_segments,
    scan_bucket,
    sql,
)

_ARG_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one ``query`` subcommand per named query."""
    parser = argparse.ArgumentParser(
        prog="pricetrail", description="Car price histories on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_commands(
        subparsers.add_parser,
        {func.__name__.replace("_", "-"): func for func in COMMANDS},
    )
    query_parser = subparsers.add_parser("query", help="Run a named query.")
    _add_commands(
        query_parser.add_subparsers(required=True, metavar="NAME").add_parser,
        discover_queries(),
    )
    return parser


def _add_commands(
    add_parser: Callable[..., argparse.ArgumentParser],
    functions: Mapping[str, Callable],
) -> None:
    for name, func in functions.items():
        description = inspect.getdoc(func)
        hints = typing.get_type_hints(func)
        subparser = add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=func)
        for parameter in list(inspect.signature(func).parameters.values())[1:]:
            arg_type, *_ = typing.get_args(hints[parameter.name]) or [
                hints[parameter.name]
            ]
            required = parameter.default is inspect.Parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_ARG_PARSERS.get(arg_type, arg_type),
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
            )
        if hints["return"] is DataFrame:
            subparser.add_argument(
                "--output", help="write Parquet here instead of showing rows"
            )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 1 if a job rejected all its input, else 0."""
    options = vars(build_parser().parse_args(argv))
    func = options.pop("run")
    output_path = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricetrail").setLevel(logging.INFO)

    result = func(build_session(), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
    else:
        print(json.dumps(asdict(result), ensure_ascii=False))
        return int(result.failed)
    return 0
