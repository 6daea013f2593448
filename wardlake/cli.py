"""Command-line interface: ``python -m wardlake <command>``.

Each command maps to a job function. Required parameters become arguments and optional scalar parameters
become options. The SparkSession is injected, and DataFrame parameters are passed as Parquet paths.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlake.plans import compaction, forecast, ingest, lake, maintenance
from wardlake.queries.registry import all_queries
from wardlake.session import build_session
from wardlake.sources.bronze import read_bronze_lines
from wardlake.sources.datasets import stream_parquet
from wardlake.streaming import aggregates, alarms, models, silver
from wardlake.streaming.ingest import ingest_landing

_PARSERS = {str: str, int: int, datetime: datetime.fromisoformat, DataFrame: str}


def quarantine(spark: SparkSession, bronze: str, table: str) -> None:
    """Overwrite the quarantine table with the bronze lines rejected by the silver job."""
    maintenance.quarantine_lines(read_bronze_lines(spark, bronze), table)


def extra_fields(spark: SparkSession, database: str, output: str) -> None:
    """Overwrite the output Parquet table with the fill rates of silver's pass-through columns."""
    lake.extra_field_report(spark, database).write.parquet(output, mode="overwrite")


def train(
    spark: SparkSession, features_csv: str, output: str, save_model: str | None = None
) -> None:
    """Train the volume model on a feature CSV and publish its predictions and metrics."""
    result = forecast.train_from_csv(spark, features_csv, output)
    if save_model:
        result.model.save(spark, save_model)


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a data directory and preview the result or write it to a new Parquet table."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"No query is called {name}. There are: {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


BATCH_COMMANDS: dict[str, Callable] = {
    "ingest": ingest.ingest_uploads,
    "upload-report": ingest.report_uploads,
    "ingest-table": ingest.ingest_table,
    "record-runs": ingest.record_ingest_runs,
    "silver": lake.build_silver,
    "gold": lake.build_gold,
    "register": lake.register_lake,
    "register-landed": lake.update_bronze_table,
    "extra-fields": extra_fields,
    "dashboard": lake.publish_dashboard,
    "refresh": lake.refresh,
    "load": lake.load_uploads,
    "features": forecast.publish_features,
    "train": train,
    "forecast": forecast.forecast,
    "site-models": forecast.publish_export_models,
    "backtest": forecast.publish_backtest,
    "quarantine": quarantine,
    "compact": compaction.compact_bronze,
    "dedupe": maintenance.store_first_deliveries,
    "latest": maintenance.store_latest_versions,
    "merge": maintenance.merge_delivery,
    "absorb": maintenance.absorb_delivery,
    "sketches": maintenance.store_daily_sketches,
    "query": query,
}
STREAM_COMMANDS: dict[str, Callable[..., StreamingQuery]] = {
    "stream-ingest": ingest_landing,
    "stream-silver": silver.clean_bronze,
    "stream-dedupe": silver.pass_once,
    "stream-late": silver.divert_late_readings,
    "stream-gold": aggregates.maintain_gold,
    "stream-windows": aggregates.maintain_department_windows,
    "stream-status": aggregates.maintain_patient_status,
    "stream-bursts": alarms.maintain_alarm_bursts,
    "stream-followups": alarms.maintain_alert_followups,
    "stream-score": models.score_features,
    "stream-retrain": models.retrain_volume_model,
}


def _add_argument(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    arg_type = next(iter(get_args(param.annotation)), param.annotation)
    option = "--" + param.name.replace("_", "-")
    if param.annotation == Sequence[str]:
        parser.add_argument(option, nargs="+", required=True)
    elif arg_type in _PARSERS and param.default is param.empty:
        parser.add_argument(
            param.name,
            type=_PARSERS[arg_type],
            help="a Parquet path" if arg_type is DataFrame else None,
        )
    elif arg_type in _PARSERS:
        parser.add_argument(
            option,
            type=_PARSERS[arg_type],
            default=param.default,
            help="default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="wardlake", description="Spark jobs for hospital vital-sign feeds."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in (BATCH_COMMANDS | STREAM_COMMANDS).items():
        description = inspect.getdoc(job).replace("`", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for param in inspect.signature(job).parameters.values():
            _add_argument(subparser, param)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and wait for it to finish."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    is_stream = command in STREAM_COMMANDS
    job = (BATCH_COMMANDS | STREAM_COMMANDS)[command]

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)
    spark = build_session(f"wardlake {command}")
    for name, param in inspect.signature(job).parameters.items():
        if param.annotation is SparkSession:
            args[name] = spark
        elif param.annotation is DataFrame:
            path = args[name]
            args[name] = (
                stream_parquet(spark, path) if is_stream else spark.read.parquet(path)
            )
    result = job(**args)
    if is_stream:
        result.awaitTermination()
