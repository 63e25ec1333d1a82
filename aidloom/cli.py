"""Run the jobs from a command line or a scheduler."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from aidloom.kinds import TAG_STEM
from aidloom.operators.ordering import sort_records, write_sorted_dump
from aidloom.plans.export import FORMATS, export_all
from aidloom.plans.load import FILES_PER_STEP, Loader, merge_updates, resume_load
from aidloom.plans.load_steps import STEP_BYTES
from aidloom.plans.refresh import (
    OPTIONAL_INPUTS,
    RefreshOptions,
    Source,
    full_refresh,
    rebuild_tables,
)
from aidloom.plans.restore import RESTORABLE_FORMATS, restore_export
from aidloom.queries.index import Query, all_queries
from aidloom.runtime.scratch import remove_scratch, stage
from aidloom.runtime.session import build_session
from aidloom.sinks.database import Database
from aidloom.sinks.namespace import register_tables
from aidloom.sinks.store import Store
from aidloom.sources.dump import Dump
from aidloom.sources.standard import Standard
from aidloom.sources.tables import SCHEMAS, read_table


def _get_database(spark: SparkSession, args: argparse.Namespace) -> Database | None:
    return (
        Database(spark, args.database_url, index_keys=args.index_keys)
        if args.database_url
        else None
    )


def _tables(spark: SparkSession, args: argparse.Namespace) -> Store:
    return Store(spark, f"{args.target}/tables")


def _load_standard(spark: SparkSession, args: argparse.Namespace) -> Standard:
    return Standard.read(read_table(spark, args.source, "schema_nodes"))


def _create_loader(spark: SparkSession, args: argparse.Namespace) -> Loader:
    return Loader(_load_standard(spark, args), args.lossy, args.keep_extensions)


def _open_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    return Source.open(spark, args.source, args.tag_stem, args.without)


def _register_namespace(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.namespace:
        register_tables(_tables(spark, args), args.namespace)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all tables and exports from a dump; rerun to resume after a failure."""
    options = RefreshOptions(
        rate_month=args.rate_month,
        lossy=args.lossy,
        keep_extensions=args.keep_extensions,
        namespace=args.namespace,
        export=args.export,
        formats=args.formats,
        database=_get_database(spark, args),
        destination=args.destination,
        index_keys=args.index_keys,
        resume=args.resume,
        step_bytes=args.bytes_per_step,
    )
    full_refresh(
        _open_source(spark, args), args.target, args.as_of, args.sample, options
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a dump into the raw tables in batches; rerun to resume after an interruption."""
    dump = Dump.open(spark, args.source, args.tag_stem)
    resume_load(
        _tables(spark, args), dump, _create_loader(spark, args), args.files_per_step
    )
    _register_namespace(spark, args)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge changed, new and deleted datasets into the raw tables."""
    updates = spark.read.schema(SCHEMAS["file_updates"]).parquet(args.updates)
    merge_updates(
        _tables(spark, args), updates, _create_loader(spark, args), args.tag_stem
    )
    _register_namespace(spark, args)


def _process(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the relational tables from the stored raw tables."""
    options = RefreshOptions(rate_month=args.rate_month, namespace=args.namespace)
    rebuild_tables(_tables(spark, args), _open_source(spark, args), args.as_of, options)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the published tables in every format."""
    export_store = Store(spark, f"{args.target}/exports")
    export_args = args.destination, args.formats, args.resume, args.index_keys
    export_all(
        _tables(spark, args), export_store, _get_database(spark, args), *export_args
    )


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore downloaded exports as typed tables that can be queried with SQL."""
    restore_export(
        spark, args.exports, args.format, _tables(spark, args), args.namespace
    )


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of replaced tables and exports, which a retention job may remove."""
    for store in (_tables(spark, args), Store(spark, f"{args.target}/exports")):
        for folder in store.superseded():
            print(folder)


def _sort(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a dump's current records to a new dump, with their elements in the standard's order."""
    dump = Dump.open(spark, args.source, args.tag_stem)
    write_sorted_dump(
        stage(sort_records(dump, _load_standard(spark, args)), "sorted-records"),
        args.sorted_dump,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query over a folder of Parquet tables."""
    result = args.name(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _named_query(name: str) -> Query:
    if query := all_queries().get(name):
        return query
    raise argparse.ArgumentTypeError(
        f"there is no query {name!r}; 'aidloom queries' lists them"
    )


def _list_queries() -> None:
    """List the queries and what each returns."""
    for name, query in all_queries().items():
        print(f"{name:40} {query.__doc__.splitlines()[0]}")


_DEFAULT_TRUE_FLAG = {"action": argparse.BooleanOptionalAction, "default": True}
_ARGUMENTS = {
    "source": {"help": "folder with the dump, its side files and schema_nodes.parquet"},
    "target": {"help": "folder for the tables and exports"},
    "exports": {"help": "folder of exports, as written or delivered"},
    "updates": {"help": "Parquet table of file updates"},
    "sorted_dump": {"help": "new folder for the sorted files"},
    "name": {
        "type": _named_query,
        "help": "a query, such as reports.usd_by_sector_country",
    },
    "data_dir": {"help": "folder of Parquet input tables"},
    "--tag-stem": {
        "default": TAG_STEM,
        "help": f"what the dump's own tags start with in place of {TAG_STEM!r}",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day whose exchange rates apply (default: today, UTC)",
    },
    "--rate-month": {"choices": ["recent", "historical"], "default": "recent"},
    "--sample": {"type": int, "help": "use only the first so many datasets"},
    "--lossy": {
        "action": "store_true",
        "help": "use the lossy upgrade of legacy records",
    },
    "--keep-extensions": {
        "action": "store_true",
        "help": "give publishers' own elements columns and tables",
    },
    "--files-per-step": {
        "type": int,
        "default": FILES_PER_STEP,
        "help": "publish after so many files",
    },
    "--bytes-per-step": {
        "type": int,
        "default": STEP_BYTES,
        "help": "how much XML a failure may cost to load again",
    },
    "--namespace": {
        "help": "database of Spark's catalog in which to register the tables"
    },
    "--export": _DEFAULT_TRUE_FLAG,
    "--formats": {
        "nargs": "+",
        "choices": FORMATS,
        "default": FORMATS,
        "help": "the formats to export (default: all)",
    },
    "--without": {
        "nargs": "+",
        "choices": OPTIONAL_INPUTS,
        "default": (),
        "help": "side files to do without",
    },
    "--database-url": {"help": "JDBC URL of the database to export to"},
    "--index-keys": {
        **_DEFAULT_TRUE_FLAG,
        "help": "index the link columns in the exported database",
    },
    "--resume": {
        **_DEFAULT_TRUE_FLAG,
        "help": "take over the finished stages of an attempt that stopped",
    },
    "--format": {
        "choices": RESTORABLE_FORMATS,
        "default": "dump",
        "help": "the export to restore from",
    },
    "--destination": {"help": "folder to copy the exports to"},
    "--output": {
        "help": "new Parquet folder for the result (default: print its first rows)"
    },
}

_COMMANDS = {
    _refresh: """source target --tag-stem --as-of --rate-month --sample --lossy --keep-extensions --namespace
                 --without --export --formats --database-url --index-keys --destination --resume --bytes-per-step""",
    _load: "source target --tag-stem --lossy --keep-extensions --files-per-step --namespace",
    _merge: "source target updates --tag-stem --lossy --keep-extensions --namespace",
    _process: "source target --tag-stem --as-of --rate-month --namespace --without",
    _export: "target --formats --database-url --index-keys --destination --resume",
    _restore: "exports target --format --namespace",
    _superseded: "target",
    _sort: "source sorted_dump --tag-stem",
    _query: "name data_dir --output",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aidloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(run=handler, as_of=datetime.now(timezone.utc).date())
    subparsers.add_parser("queries", help=_list_queries.__doc__).set_defaults(run=None)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("aidloom").setLevel(logging.INFO)
    if spark is not None:
        args.run(spark, args)
        return
    spark = build_session()
    try:
        args.run(spark, args)
    finally:
        remove_scratch(spark)
