"""Readers for a dump's reference files: code lists, code list mappings, exchange rates and dump metadata."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from aidloom.functions.sql import literal, literal_list
from aidloom.functions.values import cast_from_text
from aidloom.kinds import ACTIVITY, TAG_STEM
from aidloom.runtime.files import exists, write_files
from aidloom.runtime.sizing import create_local_df
from aidloom.sinks.csv_files import get_csv_read_options
from aidloom.sources.tables import SCHEMAS

MAPPING_SCHEMA = "path STRING, codelist STRING"
CODELIST_SCHEMA = (
    "attributes STRUCT<name: STRING>, data MAP<STRING, MAP<STRING, STRING>>"
)

# Overrides for the published mappings: each of these code lists applies only to the paths given here.
PINNED_CODELISTS = {
    "Version": (),
    "Country": ("recipientcountry/@code", "transaction/recipientcountry/@code"),
}

# Matches the leading record tag of a mapping path, regardless of the tag's stem.
_RECORD_PREFIX_PATTERN = f"^//[^/]+{ACTIVITY.record_tag.removeprefix(TAG_STEM)}/"


class SideFiles:
    """``mappings.json``, ``metadata.json``, ``codelists/*.json`` and ``rates/*.csv`` in one folder.

    Reading one that isn't there is an error, since a run without it would replace good tables by poorer ones.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @staticmethod
    def unpack(files: DataFrame, folder: str) -> SideFiles:
        """Write a table of downloaded files (``path``, ``content``) to a folder and return a reader for it."""
        write_files(files.select("path", "content"), folder)
        return SideFiles(files.sparkSession, folder)

    def _json(self, path: str, schema: str) -> DataFrame:
        return self._read(path, schema, "json", multiLine=True, pathGlobFilter="*.json")

    def _read(
        self, path: str, schema: str, file_format: str, **options: str | bool
    ) -> DataFrame:
        location = f"{self.folder}/{path}"
        if not exists(self.spark, location):
            raise FileNotFoundError(f"The source lacks {location}")
        return self.spark.read.load(location, file_format, schema, **options)

    def codelists(self) -> DataFrame:
        """Return the code lookup table for these files. See `build_code_lookup`."""
        return build_code_lookup(
            self._json("mappings.json", MAPPING_SCHEMA),
            self._json("codelists", CODELIST_SCHEMA),
        )

    def exchange_rates(self) -> DataFrame:
        """Read all exchange rate files. Columns are matched by position because header spellings vary."""
        return self._read(
            "rates",
            SCHEMAS["exchange_rates"],
            "csv",
            recursiveFileLookup=True,
            **get_csv_read_options(),
        )

    def metadata(self, now: datetime | None = None) -> DataFrame:
        """Return the run metadata for these files. See `build_run_metadata`."""
        return build_run_metadata(self._json("metadata.json", "updated_at STRING"), now)


def parse_json_files(files: DataFrame, pattern: str, schema: str) -> DataFrame:
    """Parse the JSON objects in the files (``path``, ``content``) whose path matches the SQL ``LIKE`` pattern."""
    json_expr = f"from_json(content, {literal(f'ARRAY<STRUCT<{schema}>>')})"
    return files.where(f"path LIKE {literal(pattern)}").selectExpr(
        f"inline({json_expr})"
    )


def codelists_from_table(files: DataFrame) -> DataFrame:
    """Build the code lookup table from a table of downloaded files. See `build_code_lookup`."""
    mappings = parse_json_files(files, "mappings.json", MAPPING_SCHEMA)
    return build_code_lookup(
        mappings, parse_json_files(files, "codelists/%.json", CODELIST_SCHEMA)
    )


def metadata_from_table(files: DataFrame, now: datetime | None = None) -> DataFrame:
    """Build the run metadata from a table of downloaded files. See `build_run_metadata`."""
    return build_run_metadata(
        parse_json_files(files, "metadata.json", "updated_at STRING"), now
    )


def default_run_metadata(spark: SparkSession) -> DataFrame:
    """Build the run metadata for a dump that has no timestamp."""
    return build_run_metadata(create_local_df(spark, [(None,)], "updated_at STRING"))


def build_code_lookup(mappings: DataFrame, codelists: DataFrame) -> DataFrame:
    """Return one row per record ``path`` and ``code``, with the code's ``name`` and source ``codelist``.

    An entry without a name falls back to its code. If several code lists define the same code for a path, the list
    whose name sorts last takes precedence.
    """
    overrides = [
        (path, codelist)
        for codelist, paths in PINNED_CODELISTS.items()
        for path in paths
    ]
    paths = (
        mappings.where(
            f"path IS NOT NULL AND codelist NOT IN ({literal_list(PINNED_CODELISTS)})"
        )
        .selectExpr(
            f"replace(regexp_replace(path, {literal(_RECORD_PREFIX_PATTERN)}, ''), '-') AS path",
            "codelist",
        )
        .union(create_local_df(mappings.sparkSession, overrides, MAPPING_SCHEMA))
    )
    return (
        codelists.selectExpr(
            "attributes.name AS codelist", "explode(data) AS (code, entry)"
        )
        .selectExpr(
            "codelist",
            "code",
            "IF(map_contains_key(entry, 'name'), entry['name'], code) AS name",
        )
        .join(paths, "codelist")
        .groupBy("path", "code")
        .agg(expr("max(struct(codelist, name)) AS winner"))
        .select("path", "code", "winner.name", "winner.codelist")
    )


def build_run_metadata(
    dump_metadata: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return a single row with the dump and run timestamps, in UTC and truncated to seconds."""
    run_time = (now or datetime.now(timezone.utc)).astimezone(timezone.utc)
    return dump_metadata.coalesce(1).selectExpr(
        f"max({cast_from_text('substring(updated_at, 1, 19)', 'datetime')}) AS data_dump_updated_at",
        f"TIMESTAMP_NTZ '{run_time:%Y-%m-%d %H:%M:%S}' AS tables_updated_at",
    )
