"""Queries that flatten nested records into rows linked by foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidloom.functions.sql import name_value_array
from aidloom.kinds import ACTIVITY, ACTIVITY_DATES
from aidloom.operators import leaves
from aidloom.operators.flatten import ERROR_COLUMN, ancestor_keys, non_object_error
from aidloom.operators.grouping import summarise
from aidloom.operators.labels import code_key
from aidloom.plans.process import RAW_OBJECTS, split_records
from aidloom.queries.inputs import Inputs
from aidloom.runtime.session import map_concurrently

_TRANSACTION_COLUMNS = {
    "_link": "string",
    "ref": "string",
    "humanitarian": "boolean",
    "transactiontype_code": "string",
    "transactiondate_isodate": "string",
    "value": "number",
    "value_currency": "string",
    "value_valuedate": "string",
    "providerorg_ref": "string",
    "providerorg_provideractivityid": "string",
    "receiverorg_ref": "string",
    "receiverorg_receiveractivityid": "string",
    "recipientcountry_code": "string",
    "recipientregion_code": "string",
    "recipientregion_vocabulary": "string",
    "flowtype_code": "string",
}

_BUDGET_TABLES = (
    "organisation_totalbudget",
    "organisation_totalbudget_budgetline",
    "organisation_recipientorgbudget",
    "organisation_recipientcountrybudget",
    "organisation_totalexpenditure",
)
_BUDGET_SCHEMA = """
    _link STRING, _link_organisation STRING, _link_totalbudget STRING, periodstart_isodate STRING,
    periodend_isodate STRING, value DOUBLE, value_currency STRING, recipientorg_ref STRING,
    recipientcountry_code STRING"""


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each object to ``_raw_objects`` as a flat, labelled JSON row and read it back with its field count."""
    inputs = Inputs(spark, data_dir)
    with inputs.new_store().replace() as release:
        objects_df = release.write(RAW_OBJECTS, inputs.labelled_records().raw_objects())
    return objects_df.selectExpr(
        "id",
        "object_key",
        "filetype",
        "object_type",
        "object",
        "array_size(json_object_keys(object)) AS fields",
    )


def split_child_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows written to each table and the objects dropped because they contain only lists."""
    inputs = Inputs(spark, data_dir)
    records = inputs.records()
    with inputs.new_store().replace() as release:
        split_records(release, [records])
    objects_df = records.objects(lambda level: {"depth": str(level.depth)})
    written_counts_df = summarise(
        release.read_across(release.names, "_link STRING"),
        ["table_name"],
        row_count="count(*)",
        records="count(DISTINCT substring_index(_link, '.', 1))",
    )
    dropped_counts_df = summarise(
        objects_df, ["table_name", "depth"], dropped="count_if(NOT has_row)"
    )
    counts_df = dropped_counts_df.join(written_counts_df, "table_name", "left").fillna(
        0
    )
    return counts_df.select("table_name", "depth", "row_count", "dropped", "records")


def link_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's foreign keys to its root record and to every ancestor list item."""
    records = Inputs(spark, data_dir).records()
    rows_df = records.objects(
        lambda level: {"ancestors": name_value_array(ancestor_keys(level))}
    ).where("has_row")
    keys_expr = "array_append(ancestors, struct(concat('_link_', filetype) AS name, string(id) AS value))"
    return rows_df.selectExpr(
        "table_name", "_link", f"inline({keys_expr}) AS (key_column, key_value)"
    )


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction table with its nested structs flattened into top-level columns."""
    return Inputs(spark, data_dir).records().table("transaction", _TRANSACTION_COLUMNS)


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's normalized column names with their non-null and name collision counts."""
    return leaves.compute_column_usage(Inputs(spark, data_dir).records())


def collapse_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each narrative list into a single string."""
    return leaves.extract_narratives(Inputs(spark, data_dir).records())


def encode_scalar_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each list of scalars with its storage encoding: a string array or a JSON string."""
    return leaves.extract_scalar_lists(Inputs(spark, data_dir).records()).selectExpr(
        "link",
        "IF(strings IS NULL, 'json', 'array') AS stored_as",
        "items",
        "array_join(strings, '|') AS joined",
        "json_text",
    )


def flag_non_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error rows generated for null items in child lists."""
    records = Inputs(spark, data_dir).records()
    objects_df = records.objects(
        lambda level: {
            "position": level.position,
            ERROR_COLUMN: non_object_error(level),
        }
    )
    errors_df = objects_df.where(f"{ERROR_COLUMN} IS NOT NULL")
    return errors_df.select(
        "_link", "table_name", "position", "prefix", "dataset", ERROR_COLUMN
    )


def inherit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage and activity identifier columns that each child row inherits."""
    child_rows_df = (
        Inputs(spark, data_dir)
        .records()
        .objects()
        .where("has_row AND object_key != ''")
    )
    return child_rows_df.select(
        "_link", "table_name", "dataset", "prefix", *ACTIVITY.inherited
    )


def pivot_typed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each activity's date list into planned and actual start and end columns."""
    column_types = dict.fromkeys(
        ["_link", *(column for _, column in ACTIVITY_DATES.columns)], "string"
    )
    extra_columns = {"date_items": "coalesce(array_size(object.`activity-date`), 0)"}
    return (
        Inputs(spark, data_dir)
        .records()
        .table(ACTIVITY.name, column_types, extra=lambda level: extra_columns)
    )


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and target column of each coded value that has a codelist match."""
    records = Inputs(spark, data_dir).labelled_records()
    labelled_df = records.labels.attach(
        leaves.extract_coded_values(records), code_key("path", "code"), "label", "_link"
    )
    return labelled_df.where("label IS NOT NULL").select(
        "_link", "column_name", "table_name", "code", "label"
    )


def organisation_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each organisation budget and expenditure table separately and return the union of their rows."""
    inputs = Inputs(spark, data_dir)
    records = inputs.records()
    store = inputs.new_store()
    with store.replace() as release:
        map_concurrently(
            spark, lambda name: release.write(name, records.table(name)), _BUDGET_TABLES
        )
    return store.read_across(_BUDGET_TABLES, _BUDGET_SCHEMA).selectExpr(
        "_link", "* EXCEPT (_link)"
    )
