"""The command line: ``python -m starmart <command>``, or the same arguments after ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.adoption import bootstrap_mart
from starmart.plans.backfill import backfill_late_rows
from starmart.plans.corrections import reload_date_range, repair_duplicate_members
from starmart.plans.database import (
    load_from_database,
    loaded_rows,
    resync_from_database,
)
from starmart.plans.fact import repartition_fact
from starmart.plans.ingest import ingest_files
from starmart.plans.load import FactMode, Stage, layer_totals, run_load
from starmart.plans.mart import Mart
from starmart.plans.silver import compact_silver
from starmart.plans.summary import refresh_summary, get_summary_table
from starmart.plans.undo import rollback_load
from starmart.registry import discover_queries
from starmart.schemas import DIMENSIONS
from starmart.session import build_session
from starmart.sources.adhoc import run_sql_on_files
from starmart.sources.dataset import read_dimensions, read_fact, read_watermark
from starmart.sources.folders import Folder
from starmart.sources.relational import URL_SETTING, DatabaseMark, RelationalSource
from starmart.streaming.loads import feed_silver, feed_star, ingest_arrivals
from starmart.streaming.reports import (
    feed_weekly_revenue,
    feed_yearly_units,
    get_weekly_revenue_table,
    get_yearly_units_table,
)
from starmart.streaming.runner import Arrivals

Arguments = argparse.Namespace

_STREAM_TARGETS = {
    "source": ingest_arrivals,
    "silver": feed_silver,
    "star": feed_star,
    "yearly-units": feed_yearly_units,
    "weekly-revenue": feed_weekly_revenue,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, on the given session or on a new one."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    spark = spark or build_session(arguments.master)
    if arguments.command == "query":
        result = discover_queries()[arguments.name](spark, arguments.data)
    else:
        result = arguments.run(_open_mart(spark, arguments), arguments)
    if result is None:
        return
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _setup(mart: Mart, arguments: Arguments) -> None:
    """Create the schemas and dimensions that are absent, and drop a dimension that is to be rebuilt."""
    dropped = [
        dimension for dimension in DIMENSIONS if dimension.name in arguments.drop
    ]
    mart.set_up(
        create=[dimension for dimension in DIMENSIONS if dimension not in dropped],
        drop=dropped,
    )


def _adopt(mart: Mart, arguments: Arguments) -> None:
    """Start the mart from the stored dimensions, fact and mark in a data folder."""
    spark, data = mart.spark, arguments.data
    bootstrap_mart(
        mart,
        read_dimensions(spark, data),
        read_fact(spark, data),
        read_watermark(spark, data),
    )


def _ingest(mart: Mart, arguments: Arguments) -> None:
    """Append a CSV file, or a folder of them, to the mart's source table."""
    ingest_files(mart, arguments.path, arguments.load_id)


def _export(mart: Mart, arguments: Arguments) -> None:
    """Append the rows of one ingest to a table of a relational database."""
    _build_jdbc_source(
        mart, arguments, _get_source_config_from_args(mart, arguments)
    ).append(mart.source.read([arguments.load_id]))


def _load(mart: Mart, arguments: Arguments) -> None:
    """Load the source rows above the mark through bronze and silver into gold."""
    origin = (
        _get_source_config_from_args(mart, arguments)
        if arguments.new_source
        else _resolve_source_config(mart, arguments)
    )
    settings = FactMode(arguments.fact), Stage[arguments.stop_after.upper()]
    if origin.get("table"):
        database = _build_jdbc_source(mart, arguments, origin)
        database.check(mart.spark)
        mart.record_origin(origin)
        load_from_database(mart, database, origin["mark_table"], *settings)
    else:
        source = _read_stored_source(mart, origin)
        mart.record_origin(origin)
        run_load(mart, source, *settings)


def _undo(mart: Mart, arguments: Arguments) -> None:
    """Withdraw the latest load from every layer, and set the mark back."""
    rollback_load(mart, arguments.load_id)


def _resync(mart: Mart, arguments: Arguments) -> None:
    """Reload the date codes whose rows have changed in the source's database, and list them."""
    origin = _resolve_source_config(mart, arguments)
    if not origin.get("table"):
        raise SystemExit("this mart is not loaded from a database")
    print(
        *resync_from_database(mart, _build_jdbc_source(mart, arguments, origin)),
        sep="\n",
    )


def _stream(mart: Mart, arguments: Arguments) -> None:
    """Feed a layer or a stored report from the files that arrive in a folder."""
    arrivals = Arrivals(arguments.path, arguments.files_per_batch, arguments.interval)
    _STREAM_TARGETS[arguments.target](mart, arrivals).awaitTermination()


def _summarise(mart: Mart, arguments: Arguments) -> None:
    """Add the new deliveries to the stored monthly summary per branch."""
    origin = _resolve_source_config(mart, arguments)
    if origin.get("table"):
        raise SystemExit(
            "the summary goes by deliveries, which a database source does not number"
        )
    refresh_summary(get_summary_table(mart), _read_stored_source(mart, origin))


def _backfill(mart: Mart, arguments: Arguments) -> DataFrame:
    """Load the rows that came too late for the mark, and list the corrected grains."""
    with _open_source(mart, arguments) as source:
        return backfill_late_rows(mart, source)


def _reload(mart: Mart, arguments: Arguments) -> None:
    """Replace a range of loaded date codes in the fact from the source."""
    with _open_source(mart, arguments) as source:
        reload_date_range(mart, source, arguments.first, arguments.last)


def _repair(mart: Mart, _: Arguments) -> None:
    """Collapse business keys that are stored under several ids."""
    repair_duplicate_members(mart)


def _compact(mart: Mart, _: Arguments) -> None:
    """Rewrite silver into few files per sale year."""
    compact_silver(mart)


def _repartition(mart: Mart, _: Arguments) -> None:
    """Rewrite the fact into partitions that suit the size it has grown to."""
    repartition_fact(mart)


def _status(mart: Mart, _: Arguments) -> DataFrame:
    """Show the rows and revenue of every layer, and the mark."""
    return layer_totals(mart)


def _superseded(mart: Mart, _: Arguments) -> None:
    """List the folders that only hold earlier states. Nothing is removed."""
    for folder in mart.superseded_folders():
        print(folder.path)


def _sql(mart: Mart, arguments: Arguments) -> DataFrame:
    """Run SQL on the gold tables by name, and on the folders {source}, {bronze} and {silver}."""
    stored_reports = [
        get_summary_table(mart),
        get_yearly_units_table(mart),
        get_weekly_revenue_table(mart),
    ]
    for table in [*mart.gold_tables().values(), *stored_reports]:
        table.sync_catalog()
    layers = {"source": mart.source, "bronze": mart.bronze, "silver": mart.silver}
    paths = {name: layer.folder.path for name, layer in layers.items()}
    return run_sql_on_files(mart.spark, arguments.statement, **paths)


def _open_mart(spark: SparkSession, arguments: Arguments) -> Mart:
    layers = {
        "bronze_path": arguments.bronze,
        "silver_path": arguments.silver,
        "gold_path": arguments.gold,
    }
    mart = Mart(spark, arguments.mart, arguments.schema_prefix, **layers).set_up()
    origin = mart.origin() or {}
    if (
        origin.get("mark_table")
        and "jdbc_properties" in arguments
        and not getattr(arguments, "new_source", False)
    ):
        return mart.with_mark(
            DatabaseMark(
                spark, _build_jdbc_source(mart, arguments, origin), origin["mark_table"]
            )
        )
    return mart


def _get_source_config_from_args(mart: Mart, arguments: Arguments) -> dict:
    """The source that the arguments name; empty for the mart's own."""
    if arguments.jdbc_table:
        names = dict(pair.split("=", 1) for pair in arguments.jdbc_column)
        return {
            "table": arguments.jdbc_table,
            "column_names": names,
            "mark_table": arguments.jdbc_mark_table,
        }
    return (
        {"path": Folder(mart.spark, arguments.source).path} if arguments.source else {}
    )


def _resolve_source_config(mart: Mart, arguments: Arguments) -> dict:
    """The source that the mart is loaded from. Its mark only makes sense there, so another one is refused."""
    named = _get_source_config_from_args(mart, arguments)
    recorded = mart.origin()
    if recorded is None:
        return named
    if any(value and value != recorded.get(name) for name, value in named.items()):
        raise SystemExit(
            f"this mart is loaded from {recorded or 'its own source'}; see load --new-source"
        )
    return recorded


def _open_source(mart: Mart, arguments: Arguments) -> AbstractContextManager[DataFrame]:
    """The source's rows for a correction. From a database, those up to the mark are fetched once."""
    origin = _resolve_source_config(mart, arguments)
    if origin.get("table"):
        return loaded_rows(mart, _build_jdbc_source(mart, arguments, origin))
    return nullcontext(_read_stored_source(mart, origin))


def _read_stored_source(mart: Mart, origin: dict) -> DataFrame:
    if origin:
        return mart.spark.read.parquet(origin["path"], mergeSchema=True)
    if not mart.source.load_ids():
        raise SystemExit(
            "nothing was ingested into this mart; name a source with --source or --jdbc-table"
        )
    return mart.source.read()


def _build_jdbc_source(
    mart: Mart, arguments: Arguments, origin: dict
) -> RelationalSource:
    return RelationalSource(
        mart.spark.conf.get(URL_SETTING),
        origin["table"],
        (
            json.loads(Path(arguments.jdbc_properties).read_text())
            if arguments.jdbc_properties
            else {}
        ),
        arguments.jdbc_connections,
        origin["column_names"],
        arguments.jdbc_timeout,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="Build and query a vehicle-sales mart."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    place, connection, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    place.add_argument("--mart", required=True, help="the mart's root folder")
    place.add_argument(
        "--schema-prefix",
        default="",
        help="put before the schema names silver and gold",
    )
    for layer in ("bronze", "silver", "gold"):
        place.add_argument(
            f"--{layer}", help=f"the folder of {layer}, if it is not under the root"
        )
    connection.add_argument(
        "--jdbc-properties",
        help="a JSON file with connection properties, such as the password",
    )
    connection.add_argument(
        "--jdbc-connections", type=int, default=RelationalSource.connections
    )
    connection.add_argument(
        "--jdbc-timeout",
        type=int,
        default=RelationalSource.timeout_seconds,
        help="in seconds",
    )
    database = argparse.ArgumentParser(add_help=False, parents=[connection])
    database.add_argument(
        "--jdbc-column",
        action="append",
        default=[],
        help="a column's name in the database, such as sale_day=Day",
    )
    source = argparse.ArgumentParser(add_help=False, parents=[database])
    source.add_argument(
        "--source",
        help="Parquet source table; by default that of the first load, or the mart's own",
    )
    source.add_argument(
        "--jdbc-table", help=f"read this table of the database at {URL_SETTING}"
    )
    source.add_argument(
        "--jdbc-mark-table", help="keep the mark in this table of the same database"
    )
    output.add_argument(
        "--output",
        help="new Parquet folder for the result; by default its start is shown",
    )

    def on_mart(
        run: Callable[[Mart, Arguments], object], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=[place, *shared]
        )
        command.set_defaults(run=run)
        return command

    names = [dimension.name for dimension in DIMENSIONS]
    on_mart(_setup).add_argument("--drop", action="append", default=[], choices=names)
    on_mart(_adopt).add_argument(
        "--data", required=True, help="folder with the stored tables"
    )
    ingest = on_mart(_ingest)
    ingest.add_argument("path")
    ingest.add_argument(
        "--load-id", help="a name under which a repeated ingest adds nothing"
    )
    export = on_mart(_export, database)
    export.add_argument("load_id")
    export.add_argument(
        "--jdbc-table", required=True, help=f"a table of the database at {URL_SETTING}"
    )
    export.set_defaults(jdbc_mark_table=None)
    load = on_mart(_load, source)
    load.add_argument(
        "--new-source",
        action="store_true",
        help="the source has moved; load from the named one",
    )
    load.add_argument(
        "--fact",
        default=FactMode.UPSERT.value,
        choices=[mode.value for mode in FactMode],
    )
    load.add_argument(
        "--stop-after", default="fact", choices=[stage.name.lower() for stage in Stage]
    )
    stream = on_mart(_stream)
    stream.add_argument("target", choices=_STREAM_TARGETS)
    stream.add_argument(
        "path", help="folder of CSV files for the source, of Parquet files otherwise"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--interval",
        help="such as '1 minute', to keep running; by default the stream stops when done",
    )
    on_mart(_undo, connection).add_argument(
        "load_id", help="the name of the load's folder in bronze"
    )
    on_mart(_resync, source)
    on_mart(_summarise, source)
    on_mart(_backfill, source, output)
    reload = on_mart(_reload, source)
    reload.add_argument("first")
    reload.add_argument("last")
    for maintenance in (_repair, _compact, _repartition, _superseded):
        on_mart(maintenance)
    on_mart(_status, connection, output)
    on_mart(_sql, output).add_argument("statement")

    commands.add_parser("list", help="List the ready-made queries.")
    query = commands.add_parser(
        "query", help="Run a ready-made query on a data folder.", parents=[output]
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("--data", required=True, help="folder with the input tables")
    return parser
