"""Land, load, refresh, publish and query a wallet ledger."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tallyhall.jobs import dashboard, incremental, loading, refresh
from tallyhall.queries.catalog import QUERIES
from tallyhall.session import build_session
from tallyhall.sources.database import Database
from tallyhall.sources.landing import TRANSACTION_FILES, FileRule, open_folder
from tallyhall.sources.topic import stream_kafka_topic, stream_topic_table
from tallyhall.sources.warehouse import Warehouse
from tallyhall.streaming import landing, monitors, originals, transfers, verdicts
from tallyhall.vocabulary import BLOCKED_IDS

Options = argparse.Namespace

STREAMS = {
    verdicts.VALIDATION_RESULTS: verdicts.start_validation,
    verdicts.BALANCES: verdicts.start_live_balances,
    originals.HOURLY_VOLUME: originals.start_hourly_volume,
    originals.REPLAY_ALERTS: originals.start_replay_alerts,
    transfers.MATCHES: transfers.start_transfer_matching,
    monitors.ORPHAN_ALERTS: monitors.start_orphan_alerts,
    monitors.ERROR_RATES: monitors.start_error_rates,
}

# JDBC credentials come from environment variables because CLI arguments are visible in the process list.
CREDENTIAL_ENV_VARS = {
    "user": "TALLYHALL_DATABASE_USER",
    "password": "TALLYHALL_DATABASE_PASSWORD",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Failures exit with a non-zero status so that a scheduler can detect them."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhall").setLevel(logging.INFO)
    options.run(options)


def _land(options: Options) -> None:
    """Write the topic to JSON Lines files partitioned by day."""
    checkpoint = _open_warehouse(options).stream_checkpoint("landing")
    stream = landing.start_landing(
        _read_topic_stream(options),
        options.landing,
        checkpoint,
        options.lines_per_file,
        options.every,
    )
    stream.awaitTermination()


def _refresh(options: Options) -> None:
    """Load newly landed files, then rebuild and audit the silver and gold tables from the full history."""
    warehouse = _open_warehouse(options)
    landing_area = open_folder(warehouse.spark, options.landing)
    refresh.load_and_refresh(
        warehouse,
        landing_area,
        options.run_time,
        options.blocked_ids,
        _build_file_rule(options),
    )
    refresh.control_totals(warehouse.version()).show(truncate=False)


def _catch_up(options: Options) -> None:
    """Load newly landed files, then merge them into the incremental tables and validate the result."""
    warehouse = _open_warehouse(options)
    loading.load_files(
        warehouse,
        open_folder(warehouse.spark, options.landing),
        options.run_time,
        _build_file_rule(options),
    )
    incremental.catch_up(warehouse, options.blocked_ids)
    dashboard.check_latest(warehouse.version())


def _archive(options: Options) -> None:
    """Compact landed files into a few large files per arrival date."""
    warehouse = _open_warehouse(options)
    landing_area = open_folder(warehouse.spark, options.landing)
    loading.archive_files(
        warehouse, landing_area, options.lines_per_file, _build_file_rule(options)
    )


def _stream(options: Options) -> None:
    """Run a streaming query that updates one table from the topic."""
    start_stream = STREAMS[options.table]
    kwargs = _filter_kwargs(
        start_stream, every=options.every, blocked_ids=options.blocked_ids
    )
    start_stream(
        _read_topic_stream(options), _open_warehouse(options), **kwargs
    ).awaitTermination()


def _publish(options: Options) -> None:
    """Overwrite tables in a relational database with the output of the latest refresh or catch-up."""
    credentials = {
        key: os.environ[env_var]
        for key, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    dashboard.publish(
        _open_warehouse(options).version(),
        Database(options.url, credentials),
        options.tables,
    )


def _compact(options: Options) -> None:
    """Compact incrementally written tables to speed up reads."""
    with _open_warehouse(options).commit() as commit:
        for table in options.tables:
            commit.compact(table)


def _list_unused_dirs(options: Options) -> None:
    """List data directories that recent versions no longer reference. Nothing is deleted."""
    for directory in _open_warehouse(options).unused_folders(options.versions_kept):
        print(directory)


def _run_sql(options: Options) -> None:
    """Run Spark SQL against the warehouse tables."""
    version = _open_warehouse(options).version(options.version)
    version.create_views()
    _write_or_show(version.spark.sql(options.statement), options)


def _run_query(options: Options) -> None:
    """Run a built-in query on a directory of input tables."""
    query = QUERIES[options.name]
    kwargs = _filter_kwargs(
        query, warehouse_dir=options.warehouse, blocked_ids=options.blocked_ids
    )
    _write_or_show(query(build_session(), options.data, **kwargs), options)


def _list_queries(options: Options) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:<30}{inspect.getdoc(query).splitlines()[0]}")


def _open_warehouse(options: Options) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _read_topic_stream(options: Options) -> DataFrame:
    if options.kafka:
        rate_limits = (
            {"maxOffsetsPerTrigger": str(options.batch_size)}
            if options.batch_size
            else {}
        )
        return stream_kafka_topic(
            build_session(), options.kafka, options.topic, **rate_limits
        )
    return stream_topic_table(build_session(), options.topic, options.batch_size)


def _build_file_rule(options: Options) -> FileRule:
    return FileRule(options.name_part, options.suffix)


def _filter_kwargs(func: Callable, **kwargs) -> dict:
    return {
        name: value
        for name, value in kwargs.items()
        if name in inspect.signature(func).parameters
    }


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _parser() -> argparse.ArgumentParser:
    warehouse_args, topic_args, file_args, load_args, rule_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder or URI of the stored tables"
    )
    topic_args.add_argument(
        "--topic",
        required=True,
        help="Parquet folder of messages or, with --kafka, a topic name",
    )
    topic_args.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    topic_args.add_argument(
        "--every",
        metavar="INTERVAL",
        help="run on, such as every '60 seconds'; else stop when done",
    )
    topic_args.add_argument(
        "--batch-size",
        type=int,
        help="most files or, with --kafka, messages in one micro-batch",
    )
    file_args.add_argument(
        "--landing", required=True, help="folder or URI of the landed files"
    )
    file_args.add_argument(
        "--name-part",
        default=TRANSACTION_FILES.part,
        help="take files whose name contains this",
    )
    file_args.add_argument(
        "--suffix",
        default=TRANSACTION_FILES.suffix,
        help="take files whose name ends in this",
    )
    load_args.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="UTC; default now",
    )
    rule_args.add_argument(
        "--blocked-ids",
        nargs="*",
        default=BLOCKED_IDS,
        help="transaction ids to reject outright",
    )
    output_args.add_argument(
        "--output",
        help="new Parquet folder for the result; without one its first rows are shown",
    )

    parser = argparse.ArgumentParser(prog="tallyhall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Options], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    land_parser = add_command("land", _land, topic_args, warehouse_args)
    land_parser.add_argument(
        "--landing", required=True, help="folder or URI to write to"
    )
    land_parser.add_argument(
        "--lines-per-file", type=int, default=landing.LINES_PER_FILE
    )
    add_command("refresh", _refresh, file_args, warehouse_args, load_args, rule_args)
    add_command("catch-up", _catch_up, file_args, warehouse_args, load_args, rule_args)
    archive_parser = add_command("archive", _archive, file_args, warehouse_args)
    archive_parser.add_argument(
        "--lines-per-file", type=int, default=loading.ARCHIVE_LINES_PER_FILE
    )
    add_command("stream", _stream, topic_args, warehouse_args, rule_args).add_argument(
        "table", choices=STREAMS
    )
    publish_parser = add_command("publish", _publish, warehouse_args)
    publish_parser.add_argument("--url", required=True, help="JDBC URL")
    publish_parser.add_argument(
        "--tables", nargs="+", default=(refresh.SUMMARY, refresh.RECONCILIATION)
    )
    add_command("compact", _compact, warehouse_args).add_argument("tables", nargs="+")
    add_command("unused", _list_unused_dirs, warehouse_args).add_argument(
        "--versions-kept", type=int, default=10
    )
    sql_parser = add_command("sql", _run_sql, warehouse_args, output_args)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--version", type=int, help="read an earlier version of the warehouse"
    )
    query_parser = add_command("query", _run_query, rule_args, output_args)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder or URI of the input tables"
    )
    query_parser.add_argument(
        "--warehouse", help="where a query that stores tables keeps them"
    )
    add_command("list", _list_queries)
    return parser
