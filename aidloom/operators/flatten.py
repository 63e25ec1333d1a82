"""Flatten nested records into rows linked by primary and foreign keys.

There are two ways to traverse the records, and neither joins or groups them. `NestedRecords.table` explodes down to one
nesting level and returns a wide table, reading only that branch of the Parquet schema. `NestedRecords.objects` visits
all levels in a single scan and returns one long table, for operations that span every table.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from aidloom.functions.lists import last_of_type
from aidloom.functions.sql import (
    NULL_STRING,
    array_of,
    field,
    flat_map,
    joined,
    literal,
    literal_list,
    alias_exprs,
    quote,
    struct_of,
    translate,
    when,
)
from aidloom.functions.values import (
    Value,
    coalesce_as_type,
    coalesce_for_json,
    type_initial,
    type_from_initial,
)
from aidloom.kinds import KINDS, RecordKind
from aidloom.operators.grouping import summarise
from aidloom.operators.labels import LabelLookup, code_key
from aidloom.operators.layout import RECORD_COLUMN, LeafField, NestingLevel
from aidloom.runtime.scratch import stage
from aidloom.runtime.sizing import create_local_df, ensure_min_parallelism

RECORD_COLUMNS = ("id", "filetype", "dataset", "prefix", RECORD_COLUMN)

# Error column and message for a null array element, which has no values of its own.
ERROR_COLUMN = "__error"
NON_OBJECT_MESSAGE = "A non object is in array of objects"

LevelDescriber = Callable[[NestingLevel], Mapping[str, str] | None]


def table_name(kind: RecordKind, level: NestingLevel) -> str:
    """Return the output table name for a record kind and nesting level."""
    return kind.table_prefix + level.name if level.parent else kind.name


def link(level: NestingLevel) -> str:
    """Return a SQL expression for an object's primary key: the record id followed by its path within the record."""
    return f"concat_ws('.', string(id), {level.key})" if level.parent else "string(id)"


def ancestor_keys(level: NestingLevel) -> dict[str, str]:
    """Return the foreign key expressions that reference each enclosing array element, by column name."""
    return {f"_link_{ancestor.name}": link(ancestor) for ancestor in level.lists[:-1]}


def non_object_error(level: NestingLevel) -> str:
    """Return the error expression for a null array element, whose row is kept to preserve its siblings' positions."""
    return when(f"{level.item} IS NULL", literal(NON_OBJECT_MESSAGE))


def _as_string_values(expr: str) -> list[Value]:
    return [Value(expr, "string")]


class NestedRecords:
    """Exposes raw nested records, which have the `RECORD_COLUMNS`, as flat tables."""

    def __init__(
        self,
        records: DataFrame,
        kinds: Sequence[RecordKind] = KINDS,
        labels: LabelLookup | None = None,
    ):
        self.records = records
        self.kinds = kinds
        self.labels = labels
        self.root = NestingLevel(records.schema[RECORD_COLUMN].dataType)

    def _by_kind(
        self, get_columns: Callable[[RecordKind], Mapping[str, str]]
    ) -> dict[str, str]:
        """Merge the columns of all record kinds into CASE expressions that are null for kinds without the column."""
        cases: dict[str, str] = {}
        for kind in self.kinds:
            for name, expr in get_columns(kind).items():
                cases[name] = (
                    f"{cases.get(name, '')} WHEN {literal(kind.name)} THEN {expr}"
                )
        return {
            name: f"CASE filetype{branches} END" for name, branches in cases.items()
        }

    @cached_property
    def _record_keys(self) -> dict[str, str]:
        return self._by_kind(lambda kind: {kind.link_column: "string(id)"})

    @cached_property
    def _inherited(self) -> dict[str, str]:
        """The record-level columns that are copied to every child row."""
        values = self.root.values
        return self._by_kind(
            lambda kind: {
                c: coalesce_as_type(values[c], "string")
                for c in kind.inherited
                if c in values
            }
        )

    @cached_property
    def _lifted(self) -> dict[str, str]:
        """The columns pivoted onto the record's own row from a child array, one per element type."""
        levels_by_field = {level.route[0]: level for level in self.root.children}

        def build_pivot_columns(kind: RecordKind) -> dict[str, str]:
            spec = kind.lifted
            level = levels_by_field.get((spec.name,)) if spec else None
            if level is None or not {spec.type_field, spec.value_field} <= set(
                level.struct.names
            ):
                return {}
            return {
                column: f"string({last_of_type(level.items, spec.type_field, item_type, spec.value_field)})"
                for item_type, column in spec.columns
            }

        return self._by_kind(build_pivot_columns)

    @cached_property
    def _prepared(self) -> DataFrame:
        """The records with their key, inherited and pivoted columns added, so these are computed once per record."""
        kind_filter = f"filetype IN ({literal_list(kind.name for kind in self.kinds)})"
        record_exprs = self._record_keys | self._inherited | self._lifted
        return self.records.where(kind_filter).selectExpr(
            *RECORD_COLUMNS, *alias_exprs(record_exprs)
        )

    def _keys(self, level: NestingLevel) -> dict[str, str]:
        return {
            "_link": link(level),
            **{name: quote(name) for name in self._record_keys},
            **ancestor_keys(level),
        }

    def _values(self, level: NestingLevel) -> dict[str, list[Value]]:
        """Return a level's columns, excluding keys and labels. Added values take precedence on a name collision."""
        from_record = self._inherited if level.parent else self._lifted
        added_exprs = {
            name: quote(name) for name in ("dataset", "prefix", *from_record)
        }
        if level.parent:
            added_exprs[ERROR_COLUMN] = non_object_error(level)
        values = {name: _as_string_values(expr) for name, expr in added_exprs.items()}
        keys = self._keys(level)
        for name, source_values in level.values.items():
            if name not in keys:
                values[name] = values.get(name, []) + source_values
        return values

    def _labelled(self, level: NestingLevel) -> dict[str, LeafField]:
        return self.labels.columns(level) if self.labels else {}

    def _places(self) -> Iterator[tuple[RecordKind, NestingLevel]]:
        return ((kind, level) for kind in self.kinds for level in self.root.walk())

    def has_table(self, name: str) -> bool:
        """Return whether the schema defines the table, even if it has no rows."""
        return any(table_name(*kind_level) == name for kind_level in self._places())

    def table(
        self,
        name: str,
        column_types: Mapping[str, str | None] | None = None,
        keep_empty: bool = False,
        from_record: Mapping[str, str] | None = None,
        extra: Callable[[NestingLevel], Mapping[str, str]] = lambda level: {},
    ) -> DataFrame:
        """Build one flat table with its keys, lineage, inherited columns, source values and labels.

        Args:
            name: the table name. The result is empty if the schema doesn't define the table.
            column_types: the columns to select, in order, with their catalog types. Those not in the schema are null.
            keep_empty: also emit rows for objects that contain only child arrays.
            from_record: additional columns, as expressions over the record.
            extra: additional columns, as expressions over the table's level, its ancestors and ``from_record``.
        """
        from_record = from_record or {}
        records = (
            self._prepared.selectExpr("*", *alias_exprs(from_record))
            if from_record
            else self._prepared
        )
        kind_levels = [
            (kind, level)
            for kind, level in self._places()
            if table_name(kind, level) == name
        ]
        if not kind_levels:
            records = records.limit(0)
            kind_levels = [(self.kinds[0], NestingLevel(StructType()))]
        dfs = []
        for kind, level in kind_levels:
            df = records.where(
                f"filetype = {literal(kind.name)} AND {RECORD_COLUMN} IS NOT NULL"
            )
            for array_level in level.lists:
                df = df.selectExpr(
                    "*",
                    f"posexplode({array_level.items}) AS ({array_level.position}, {array_level.item})",
                )
            df, values = self._with_values(
                df if keep_empty else df.where(level.has_row), kind, level, column_types
            )
            output_types = (
                dict.fromkeys(values) if column_types is None else column_types
            )
            exprs = {
                column: coalesce_as_type(
                    values.get(column, _as_string_values(NULL_STRING)), dtype
                )
                for column, dtype in output_types.items()
            }
            dfs.append(
                df.selectExpr(*alias_exprs(exprs | dict(extra(level))), *from_record)
            )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )

    def items(
        self,
        name: str,
        column_types: Mapping[str, str],
        from_record: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Select columns from each element of a top-level array, like `table` with ``keep_empty`` but without labels.

        Exploding an array makes Spark read every field of its elements. Zipping and exploding only the required fields
        lets it prune the rest. The trade-off is that a null element is indistinguishable from one that lacks these
        fields.
        """
        kind, level = next(
            kind_level
            for kind_level in self._places()
            if table_name(*kind_level) == name
        )
        field_names = {
            leaf.names[0]: None
            for column in column_types
            for leaf in level.columns.get(column, [])
        }
        zipped = f"arrays_zip({', '.join(field(level.items, field_name) for field_name in field_names)})"
        df = self._prepared.where(f"filetype = {literal(kind.name)}").selectExpr(
            "*", *alias_exprs(from_record or {})
        )
        df = df.selectExpr(f"* EXCEPT ({RECORD_COLUMN})", f"{zipped} AS _items")
        df = df.selectExpr(
            "*", f"posexplode_outer(_items) AS ({level.position}, {level.item})"
        )
        values = {
            column: _as_string_values(key) for column, key in self._keys(level).items()
        } | self._values(level)
        exprs = {
            column: coalesce_as_type(
                values.get(column, _as_string_values(NULL_STRING)), dtype
            )
            for column, dtype in column_types.items()
        }
        return df.where(f"{level.position} IS NOT NULL").selectExpr(
            *alias_exprs(exprs), *(from_record or {})
        )

    def _with_values(
        self,
        df: DataFrame,
        kind: RecordKind,
        level: NestingLevel,
        selected_columns: Container[str] | None,
    ) -> tuple[DataFrame, dict[str, list[Value]]]:
        """Join the selected labels to a level's exploded rows, and return those rows with the level's column values."""
        other_kind_keys = self._record_keys.keys() - {kind.link_column}
        values = {
            name: _as_string_values(key)
            for name, key in self._keys(level).items()
            if name not in other_kind_keys
        }
        values |= self._values(level)
        for slot, (name, leaf) in enumerate(self._labelled(level).items()):
            if selected_columns is None or name in selected_columns:
                df = self.labels.attach(
                    df,
                    code_key(literal(leaf.path), leaf.sql),
                    f"_label{slot}",
                    link(level),
                )
                values[name] = _as_string_values(f"_label{slot}")
        return df, values

    def objects(self, get_columns: LevelDescriber = lambda level: {}) -> DataFrame:
        """Return one row per object with ``table_name``, ``_link``, ``object_key``, ``has_row`` and record columns.

        The record columns include the inherited ones. ``get_columns`` returns additional columns for each level, and
        must use the same names and types for all levels. Levels for which it returns ``None`` are skipped, and their
        branches are not read.
        """

        def with_name_and_key(level: NestingLevel) -> Mapping[str, str] | None:
            columns = get_columns(level)
            return (
                None
                if columns is None
                else {"_name": literal(level.name), "object_key": level.key, **columns}
            )

        prefix = translate(
            "filetype", {kind.name: kind.table_prefix for kind in self.kinds}
        )
        return self._visit(with_name_and_key).selectExpr(
            "* EXCEPT (_name)",
            f"IF(object_key = '', filetype, concat({prefix}, _name)) AS table_name",
            "IF(object_key = '', string(id), concat(string(id), '.', object_key)) AS _link",
        )

    def _visit(self, get_columns: LevelDescriber) -> DataFrame:
        def build_child_arrays(level: NestingLevel) -> list[str]:
            """Return an array-of-rows expression for each of a level's child arrays, including its descendants."""
            arrays = []
            for child in level.children:
                row_expr = build_row_struct(child)
                nested_arrays = build_child_arrays(child)
                if nested_arrays:
                    rows_expr = joined(
                        [f"array({row_expr})", *nested_arrays]
                        if row_expr
                        else nested_arrays
                    )
                    arrays.append(
                        flat_map(child.items, child.item, child.position, rows_expr)
                    )
                elif row_expr:
                    rows_expr = f"transform({child.items}, ({child.item}, {child.position}) -> {row_expr})"
                    arrays.append(f"coalesce({rows_expr}, array())")
            return arrays

        def build_row_struct(level: NestingLevel) -> str | None:
            columns = get_columns(level)
            return (
                None
                if columns is None
                else struct_of({"has_row": level.has_row, **columns})
            )

        arrays = (
            [f"array({row_expr})"] if (row_expr := build_row_struct(self.root)) else []
        )
        non_null_df = ensure_min_parallelism(self._prepared).where(
            f"{RECORD_COLUMN} IS NOT NULL"
        )
        return non_null_df.selectExpr(
            f"* EXCEPT ({RECORD_COLUMN})",
            f"inline({joined(arrays + build_child_arrays(self.root))})",
        )

    def raw_objects(self) -> DataFrame:
        """Serialise every row of every table as a flat JSON ``object``, in one long table.

        Each level serialises its own JSON. Labels are joined afterwards, once per slot rather than once per coded
        column, as pre-serialised key-value pairs that are prepended to the object.
        """

        def build_json_columns(level: NestingLevel) -> dict[str, str]:
            json_fields = self._keys(level) | {
                name: coalesce_for_json(value)
                for name, value in self._values(level).items()
            }
            parent_keys = struct_of(
                {ancestor.name: ancestor.key for ancestor in level.lists[:-1]}
            )
            return {
                "members": f"to_json({struct_of(json_fields)}, map('ignoreNullFields', 'true'))",
                "parent_keys": (
                    f"to_json(array({parent_keys}))" if level.depth > 1 else "'[{}]'"
                ),
                "codes": array_of(
                    code_key(literal(leaf.path), leaf.sql)
                    for leaf in self._labelled(level).values()
                ),
            }

        df = self.objects(build_json_columns).where("has_row")
        label_fields = [self._labelled(level) for level in self.root.walk()]
        name_expr = translate(
            "path",
            {
                leaf.path: name
                for leaves in label_fields
                for name, leaf in leaves.items()
            },
        )
        # Turn {"column":"label"} into the fragment "column":"label", which is computed once per code in the lookup.
        json_fragment = f"regexp_replace(to_json(map(coalesce({name_expr}, ''), name)), '(?s)^.(.*).$', '$1,')"
        slots = [f"_label{slot}" for slot in range(max(map(len, label_fields)))]
        for index, slot in enumerate(slots):
            df = self.labels.attach(
                df, f"get(codes, {index})", slot, "_link", json_fragment
            )
        return df.selectExpr(
            "id",
            "object_key",
            "parent_keys",
            "table_name AS object_type",
            f"concat_ws('', {', '.join([literal('{'), *slots])}, substring(members, 2)) AS object",
            "filetype",
        )

    def type_census(self, tables: Container[str] | None = None) -> DataFrame:
        """Count values by ``object_type``, ``key`` and ``value_type`` without materialising the flattened rows.

        Each object is reduced to its codes and a type *signature*, with one letter per column. Both have low
        cardinality, so they are aggregated first and only the small result is labelled and expanded by column.
        If ``tables`` is given, the child arrays of other tables are neither read nor counted.
        """
        levels = list(self.root.walk())

        def build_token_columns(level: NestingLevel) -> dict[str, str] | None:
            if (
                tables is not None
                and level.parent
                and not any(table_name(kind, level) in tables for kind in self.kinds)
            ):
                return None
            signature = (
                f"concat({', '.join(map(type_initial, self._values(level).values()))})"
            )
            codes = (leaf.sql for leaf in self._labelled(level).values())
            return {
                "level": str(levels.index(level)),
                "tokens": array_of([signature, *codes]),
            }

        objects = self._visit(build_token_columns).where("has_row")
        tokens = objects.selectExpr(
            "filetype", "level", "posexplode(tokens) AS (slot, token)"
        )
        token_counts = summarise(
            tokens.where("token IS NOT NULL"), tokens.columns, count="count(*)"
        )
        counts = stage(token_counts, "signatures").join(
            self._token_columns(levels), ["filetype", "level", "slot"]
        )
        type_code = "IF(letter IS NULL, 's', substring(token, letter, 1))"
        if self.labels:
            counts = self.labels.attach(
                counts, code_key("path", "token"), "label", "key"
            )
            type_code = (
                f"IF(slot = 0, {type_code}, {type_initial(_as_string_values('label'))})"
            )
        counts = counts.selectExpr(
            "*", f"{type_from_initial(type_code)} AS value_type"
        ).where("value_type IS NOT NULL")
        return summarise(
            counts, ["object_type", "key", "value_type"], count="sum(count)"
        )

    def _token_columns(self, levels: list[NestingLevel]) -> DataFrame:
        """Map each level's signature letters and codes to their columns. Key columns are always strings."""
        rows = []
        for kind, level in self._places():
            table_info = kind.name, levels.index(level), table_name(kind, level)
            rows += [
                (*table_info, name, 0, None, None)
                for name in ("_link", kind.link_column, *ancestor_keys(level))
            ]
            rows += [
                (*table_info, name, 0, position, None)
                for position, name in enumerate(self._values(level), 1)
            ]
            label_slots = enumerate(self._labelled(level).items(), 1)
            rows += [
                (*table_info, name, slot, None, leaf.path)
                for slot, (name, leaf) in label_slots
            ]
        schema = "filetype STRING, level INT, object_type STRING, key STRING, slot INT, letter INT, path STRING"
        return create_local_df(self.records.sparkSession, rows, schema)
