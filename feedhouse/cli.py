"""Command-line interface to maintain a warehouse, transfer files and tables, or run a job on a data directory."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.feeds import FEEDS, Feed
from feedhouse.plans.directory import all_jobs
from feedhouse.schemas import TABLES, WAREHOUSE_TABLES, to_ddl
from feedhouse.session import build_session
from feedhouse.sources.database import Database
from feedhouse.sources.drop_folder import find_files
from feedhouse.sources.fetch import fetch_missing
from feedhouse.sources.json_documents import to_documents
from feedhouse.sources.stock_lists import STAGED_DELIMITER, StagedStockLists
from feedhouse.sources.tables import read_staged, table_path
from feedhouse.sources.vendor_client import FetchPolicy, HttpTransport
from feedhouse.sources.vendor_requests import plan_requests
from feedhouse.storage.table import Table
from feedhouse.streaming.inbox import drain, watch_inbox
from feedhouse.streaming.loads import archive_continuously, load_continuously
from feedhouse.warehouse.compaction import compact_warehouse
from feedhouse.warehouse.deduplication import remove_repeats
from feedhouse.warehouse.history import archive_files, merge_history
from feedhouse.warehouse.in_database import DatabaseWarehouse, land_in_table
from feedhouse.warehouse.landing import to_landing
from feedhouse.warehouse.loads import load_feeds, log_batches
from feedhouse.warehouse.repairs import release_batches
from feedhouse.warehouse.store import Run, Warehouse
from feedhouse.warehouse.sync import sync_feeds, sync_report


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(_session(), arguments.warehouse, arguments.seed)


def _database(arguments: Namespace) -> Database:
    properties = (
        json.loads(arguments.properties.read_text()) if arguments.properties else {}
    )
    return Database(_session(), arguments.url, properties, arguments.connections)


def _get_feeds(arguments: Namespace) -> list[Feed]:
    return [FEEDS[name] for name in arguments.feeds]


def _create_run(arguments: Namespace) -> Run:
    run = Run(arguments.run_time, arguments.run_name)
    print(
        f"If this stops, finish it with --run-name {run.name} --run-time {run.time.isoformat()}"
    )
    return run


def _read_table(path: str, table: str) -> DataFrame:
    return _session().read.schema(to_ddl(TABLES[table])).parquet(path)


def _show_log(feed: Feed, log_df: DataFrame) -> None:
    log_df.drop("batch_id").groupBy(
        F.lit(feed.name).alias("feed"), "status"
    ).sum().show()


def _sync_pages(arguments: Namespace, pages: DataFrame, run: Run) -> None:
    synced = sync_feeds(
        _warehouse(arguments),
        _get_feeds(arguments),
        pages,
        run,
        publish=not arguments.landing_only,
    )
    sync_report(synced).show(truncate=False)


def fetch(arguments: Namespace) -> None:
    """Fetch the missing vendor pages for a date range and load them into the warehouse."""
    run = _create_run(arguments)
    vendor_config = json.loads(arguments.vendors.read_text())
    transport = HttpTransport(vendor_config["urls"], vendor_config["credentials"])
    all_requests = plan_requests(
        _read_table(arguments.dealers, "dealers"),
        arguments.first_day,
        arguments.last_day,
    )
    requests = all_requests.filter(F.col("feed").isin(arguments.feeds))
    policy = FetchPolicy(arguments.concurrency)
    _sync_pages(
        arguments,
        fetch_missing(
            _warehouse(arguments).pages(), requests, transport, policy, run.name
        ),
        run,
    )


def sync(arguments: Namespace) -> None:
    """Load previously fetched vendor pages into the warehouse."""
    _sync_pages(
        arguments, _read_table(arguments.pages, "feed_pages"), _create_run(arguments)
    )


def _load_staged(arguments: Namespace, warehouse: Warehouse) -> None:
    run = _create_run(arguments)
    staged_dfs = {
        feed: read_staged(warehouse.spark, arguments.data_dir, feed)
        for feed in _get_feeds(arguments)
    }
    landing_dfs = {feed: to_landing(df, feed, run) for feed, df in staged_dfs.items()}
    for feed, written in load_feeds(warehouse, landing_dfs, run).items():
        merge_history(warehouse, feed, staged_dfs[feed], run)
        _show_log(feed, log_batches(warehouse, feed, landing_dfs[feed], written, run))


def load(arguments: Namespace) -> None:
    """Load staged batches from a data directory into the history and warehouse tables, logging each batch."""
    _load_staged(arguments, _warehouse(arguments))


def publish(arguments: Namespace) -> None:
    """Load staged batches into database-backed warehouse tables, appending only new rows."""
    _load_staged(
        arguments,
        DatabaseWarehouse(
            _session(), arguments.warehouse, database=_database(arguments)
        ),
    )


def follow(arguments: Namespace) -> None:
    """Load the staged batches added to an inbox since the last run into the history and warehouse tables."""
    warehouse = _warehouse(arguments)
    feed = FEEDS[arguments.feed]
    stream_df = watch_inbox(warehouse.spark, arguments.inbox, f"staged_{feed.name}")
    for name, build_stream in {
        "archiving": archive_continuously,
        "loading": load_continuously,
    }.items():
        drain(
            warehouse.spark,
            build_stream(stream_df, warehouse, feed, name),
            warehouse.checkpoint_path(feed, name),
        )


def release(arguments: Namespace) -> None:
    """Load the quarantined batches that can be repaired unambiguously."""
    warehouse = _warehouse(arguments)
    run = _create_run(arguments)
    for feed in _get_feeds(arguments):
        if warehouse.quarantine(feed).exists():
            _show_log(feed, release_batches(warehouse, feed, run))


def deduplicate(arguments: Namespace) -> None:
    """Merge the variants of each VIN and remove duplicate rows."""
    remove_repeats(_warehouse(arguments)).drop(
        "vdp", "lowest_reading"
    ).groupBy().sum().show()


def tidy(arguments: Namespace) -> None:
    """Compact the history and warehouse tables, and print the obsolete directories."""
    print(*compact_warehouse(_warehouse(arguments)), sep="\n")


def snapshot(arguments: Namespace) -> None:
    """Write a snapshot of the six warehouse tables to a data directory for reporting."""
    warehouse = _warehouse(arguments)
    for name in WAREHOUSE_TABLES:
        warehouse[name].read().write.parquet(table_path(arguments.data_dir, name))


def convert(arguments: Namespace) -> None:
    """Convert a drop folder's ISO-8859-1 files to sanitized UTF-8 files with a new delimiter."""
    staged = StagedStockLists(_session(), arguments.output, arguments.new_delimiter)
    staged.replace(find_files(_session(), arguments.folder, arguments.delimiter))
    print(*staged.texts.folders())


def archive(arguments: Namespace) -> None:
    """Append rows from arbitrary delimited files to a Parquet history table, keeping the first row per key."""
    added_df = archive_files(
        Table(_session(), arguments.history),
        arguments.files,
        arguments.delimiter,
        arguments.key,
    )
    print("no files" if added_df is None else f"{added_df.count()} rows added")


def land(arguments: Namespace) -> None:
    """Overwrite an all-text database table with selected columns from delimited files. No-op if there are no files."""
    column_args = (
        arguments.columns,
        dict(pair.split("=", 1) for pair in arguments.rename),
        arguments.source,
    )
    land_in_table(
        _database(arguments),
        arguments.table,
        arguments.files,
        arguments.delimiter,
        *column_args,
        Run(),
    )


def query(arguments: Namespace) -> None:
    """Run a query in a database and write the result as Parquet, e.g. to seed a warehouse."""
    _database(arguments).query(arguments.sql, arguments.split_by).write.parquet(
        arguments.output
    )


def export(arguments: Namespace) -> None:
    """Export a warehouse table to a database, either overwriting the target or appending rows as JSON documents."""
    df = _warehouse(arguments)[arguments.name].read()
    if arguments.document_key is None:
        _database(arguments).replace_table(arguments.table, df)
    else:
        _database(arguments).append(
            arguments.table, to_documents(df, arguments.document_key)
        )


def jobs(_: Namespace) -> None:
    """List the available jobs."""
    for name, job in sorted(all_jobs().items()):
        print(f"{name:30} {job.__doc__.splitlines()[0]}")


def job(arguments: Namespace) -> None:
    """Run a job on a data directory, and show or write its result."""
    result = all_jobs()[arguments.name](_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _add_command(
    commands, action: Callable[[Namespace], None], *parents: ArgumentParser
) -> ArgumentParser:
    subparser = commands.add_parser(
        action.__name__,
        parents=parents,
        help=action.__doc__,
        description=action.__doc__,
    )
    subparser.set_defaults(action=action)
    return subparser


def _warehouse_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--warehouse", required=True, help="the folder of the warehouse"
    )
    options.add_argument(
        "--seed", help="a data folder with the rows that the warehouse started from"
    )
    return options


def _database_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument("--url", required=True, help="the JDBC address")
    options.add_argument(
        "--properties",
        type=Path,
        help="a JSON file with the user, password and the like",
    )
    options.add_argument("--connections", default=Database.connections, type=int)
    return options


def _add_warehouse_commands(add_command: Callable[..., ArgumentParser]) -> None:
    warehouse_options = _warehouse_options()
    new_run = Run()
    load_opts = ArgumentParser(add_help=False, parents=[warehouse_options])
    load_opts.add_argument(
        "--feeds",
        nargs="+",
        choices=list(FEEDS),
        default=list(FEEDS),
        help="in order of loading",
    )
    load_opts.add_argument(
        "--run-name", default=new_run.name, help="that of a stopped run, to finish it"
    )
    load_opts.add_argument(
        "--run-time",
        default=new_run.time,
        type=datetime.fromisoformat,
        help="UTC; now by default",
    )
    sync_opts = ArgumentParser(add_help=False, parents=[load_opts])
    sync_opts.add_argument(
        "--landing-only", action="store_true", help="stop before the warehouse tables"
    )

    fetch_cmd = add_command(fetch, sync_opts)
    fetch_cmd.add_argument(
        "--dealers", required=True, help="the dealer lists, as Parquet"
    )
    fetch_cmd.add_argument(
        "--vendors",
        required=True,
        type=Path,
        help="a JSON file with urls and credentials",
    )
    fetch_cmd.add_argument("--first-day", required=True, type=date.fromisoformat)
    fetch_cmd.add_argument("--last-day", required=True, type=date.fromisoformat)
    fetch_cmd.add_argument("--concurrency", default=FetchPolicy.concurrency, type=int)
    add_command(sync, sync_opts).add_argument(
        "pages", help="the vendor pages, as Parquet"
    )
    add_command(load, load_opts).add_argument("data_dir")
    add_command(publish, load_opts, _database_options()).add_argument("data_dir")
    follow_cmd = add_command(follow, warehouse_options)
    follow_cmd.add_argument("feed", choices=list(FEEDS))
    follow_cmd.add_argument(
        "inbox", help="the folder in which the batches arrive, as Parquet"
    )
    add_command(release, load_opts)
    add_command(deduplicate, warehouse_options)
    add_command(tidy, warehouse_options)
    add_command(snapshot, warehouse_options).add_argument("data_dir")


def _add_transfer_commands(add_command: Callable[..., ArgumentParser]) -> None:
    delimiter_opts = ArgumentParser(add_help=False)
    delimiter_opts.add_argument(
        "--delimiter", default=",", help="that of the files to read"
    )
    database_opts = _database_options()

    convert_cmd = add_command(convert, delimiter_opts)
    convert_cmd.add_argument("folder")
    convert_cmd.add_argument("--output", required=True)
    convert_cmd.add_argument("--new-delimiter", default=STAGED_DELIMITER)
    archive_cmd = add_command(archive, delimiter_opts)
    archive_cmd.add_argument("files", nargs="+")
    archive_cmd.add_argument("--history", required=True)
    archive_cmd.add_argument(
        "--key", nargs="+", default=[], help="column names; the whole row by default"
    )
    land_cmd = add_command(land, delimiter_opts, database_opts)
    land_cmd.add_argument("files", nargs="+")
    land_cmd.add_argument("--table", required=True)
    land_cmd.add_argument("--columns", nargs="+", required=True)
    land_cmd.add_argument("--rename", nargs="+", default=[], metavar="OLD=NEW")
    land_cmd.add_argument("--source", help="adds the columns source and date_entered")
    query_cmd = add_command(query, database_opts)
    query_cmd.add_argument("sql")
    query_cmd.add_argument(
        "--split-by", help="a whole-number column of the result, to read it in parallel"
    )
    query_cmd.add_argument("--output", required=True)
    export_cmd = add_command(export, _warehouse_options(), database_opts)
    export_cmd.add_argument("name", choices=list(WAREHOUSE_TABLES))
    export_cmd.add_argument("--table", required=True)
    export_cmd.add_argument(
        "--document-key",
        nargs="*",
        help="append JSON documents, with these columns beside them",
    )


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="feedhouse", description=__doc__)
    add_command = partial(_add_command, parser.add_subparsers(required=True))
    _add_warehouse_commands(add_command)
    _add_transfer_commands(add_command)
    add_command(jobs)
    job_cmd = add_command(job)
    job_cmd.add_argument("name", choices=sorted(all_jobs()), metavar="name")
    job_cmd.add_argument("data_dir")
    job_cmd.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected subcommand."""
    arguments = _parser().parse_args(argv)
    arguments.action(arguments)
