"""Queries that read and validate the dump and its side files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from aidloom.functions import lineage
from aidloom.functions.sql import bind_variable, coalesce_of, struct_of
from aidloom.kinds import ACTIVITY, KINDS
from aidloom.operators import extensions
from aidloom.operators.decoding import checked_records, decoded_values
from aidloom.operators.grouping import summarise
from aidloom.operators.ordering import sort_records, write_sorted_dump
from aidloom.operators.record_ids import with_first_ids
from aidloom.operators.validation import violations
from aidloom.operators.written import first_text, parse_document, scan_records
from aidloom.plans import refresh
from aidloom.plans.extend import published_extensions
from aidloom.plans.load import REJECTS, rejected
from aidloom.queries.inputs import Inputs
from aidloom.runtime.scratch import new_scratch_path, stage
from aidloom.runtime.session import map_concurrently, run_concurrently
from aidloom.sources.dump import Dump
from aidloom.sources.side_files import default_run_metadata
from aidloom.sources.standard import outline

RECORD_INDEX = "_record_index"


def scan_xml_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read selected raw values of each current-version activity from XML files."""
    inputs = Inputs(spark, data_dir)
    dump, standard = run_concurrently(spark, inputs.unpacked_dump, inputs.standard)
    column_exprs = {
        "default_currency": "r.`@default-currency`",
        "lang": "r.`@xml:lang`",
        "title": "r.title[0].narrative[0].`$`",
        "first_value": "r.transaction[0].value[0].`$`",
        "sector_codes": "concat_ws('|', r.sector.`@code`)",
        "transactions": "coalesce(bigint(array_size(r.transaction)), 0)",
    }
    records = scan_records(dump, ACTIVITY, standard.record(ACTIVITY))
    return records.selectExpr(
        "path",
        "pos",
        f"inline(array({bind_variable('r', 'record', struct_of(column_exprs))}))",
    )


def locate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's byte range in its file, with the identifier parsed by reading only that range."""
    inputs = Inputs(spark, data_dir)
    dump = inputs.unpacked_dump()
    with inputs.new_store().replace() as release:
        index = release.write(RECORD_INDEX, dump.record_index())
    trees = {kind: outline(kind.record_tag, [kind.identifier_tag]) for kind in KINDS}
    identifier = coalesce_of(
        first_text(parse_document(tree), kind.identifier_tag)
        for kind, tree in trees.items()
    )
    identifiers_df = (
        dump.only(index)
        .documents(trees, trees)
        .selectExpr("path", "pos", f"{identifier} AS identifier")
    )
    return index.join(identifiers_df, ["path", "pos"])


def split_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and record count of each file, and write the unusable files to a rejects table."""
    inputs = Inputs(spark, data_dir)
    files = stage(inputs.dump().inspect(), "datasets")
    with inputs.new_store().replace() as release:
        release.write(REJECTS, rejected(files))
    return files.select("path", "status", "records")


def route_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readable files, records and publishers by file type, version and route (legacy upgrade or current)."""
    files = Inputs(spark, data_dir).dump().inspect().where("status = 'ok'")
    return summarise(
        files.selectExpr("*", "IF(legacy, 'legacy', 'current') AS route"),
        ["filetype", "version", "route"],
        files="count(*)",
        records="sum(records)",
        publishers=f"count(DISTINCT {lineage.prefix()})",
    )


def assign_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense, deterministic id to each record."""
    files = stage(
        Inputs(spark, data_dir).dump().inspect().where("records > 0"), "datasets"
    )
    positions_df = with_first_ids(files).selectExpr(
        "*", "explode(sequence(0, int(records) - 1)) AS pos"
    )
    return positions_df.selectExpr("path", "pos", "filetype", "first_id + pos AS id")


def load_codelists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup table that maps a record path and code to a label from JSON files."""
    return Inputs(spark, data_dir).unpacked_side_files().codelists()


def load_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exchange rate table from CSV files."""
    inputs = Inputs(spark, data_dir)
    with inputs.new_store().replace() as release:
        return release.write(
            refresh.EXCHANGE_RATES, inputs.unpacked_side_files().exchange_rates()
        )


def canonicalize_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the elements of each current-version record, write a new XML dump and return each record's outline."""
    inputs = Inputs(spark, data_dir)
    records = stage(sort_records(inputs.dump(), inputs.standard()), "sorted-records")
    write_sorted_dump(records, new_scratch_path(spark, "sorted-dump"))
    return records.select("path", "pos", "outline", "changed")


def decode_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and typed value of every number, boolean and date in the current-version records."""
    inputs = Inputs(spark, data_dir)
    dump = inputs.dump()
    standard = inputs.standard()
    decoded_dfs = map_concurrently(
        spark, lambda kind: decoded_values(dump, kind, standard.record(kind)), KINDS
    )
    return reduce(DataFrame.union, decoded_dfs)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each current-version record's violations by node and rule, using the error text stored with it."""
    inputs = Inputs(spark, data_dir)
    dump = inputs.dump()
    standard = inputs.standard()
    with inputs.new_store().replace() as release:
        validated_dfs = map_concurrently(
            spark,
            lambda kind: release.write(
                kind.raw_table, checked_records(dump, kind, standard.record(kind))
            ),
            KINDS,
        )
    violations_df = reduce(DataFrame.union, map(violations, validated_dfs))
    return summarise(
        violations_df, ["path", "pos", "node", "rule"], violations="count(*)"
    )


def keep_extension_elements(
    spark: SparkSession, data_dir: str, files: str = "dump_files"
) -> DataFrame:
    """Run a full refresh and read back the published values of all extension elements and attributes.

    Each value is stored in an extra column of a standard table, a column of its ``own_table``, or otherwise
    in ``_extension_values``.
    """
    inputs = Inputs(spark, data_dir)
    source = refresh.Source(
        Dump(inputs[files]), inputs["schema_nodes"], None, default_run_metadata(spark)
    )
    options = refresh.RefreshOptions(keep_extensions=True, export=False)
    tables = refresh.full_refresh(
        source, new_scratch_path(spark, "refresh"), inputs.as_of, options=options
    )
    return published_extensions(tables)


def extension_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the usage of each extension element and attribute to identify gaps in the standard."""
    inputs = Inputs(spark, data_dir)
    dump = Dump(inputs["dump_files"].union(inputs["extension_files"]))
    return extensions.extension_usage(
        extensions.extension_values(dump, inputs.standard())
    )
