"""Mapping from a nested schema to flat tables and columns.

An *object* is a record, or an item of a *child list*: an array of structs, other than a narrative, at any depth. Each
child list is a `NestingLevel` with its own table. Every other field of an object is a `LeafField` mapped to a column.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from aidloom.functions.lists import NARRATIVE, collapse_narratives, encode_scalars
from aidloom.functions.names import column_name, step_name
from aidloom.functions.sql import NULL_STRING, field, literal
from aidloom.functions.values import Value, coalesce_as_type

RECORD_COLUMN = "object"

FieldPath = tuple[str, ...]


@dataclass(frozen=True)
class LeafField:
    """A leaf field of an object. ``names`` is its path relative to the object, and ``path`` relative to the record."""

    names: FieldPath
    path: str
    data_type: DataType
    sql: str

    @property
    def column(self) -> str:
        """The output column name."""
        return column_name(self.names)

    @property
    def steps(self) -> str:
        """The dotted path appended to the object's link to form this field's link."""
        return ".".join(map(step_name, self.names))

    @property
    def is_text(self) -> bool:
        """Whether the field is a plain string."""
        return isinstance(self.data_type, StringType)

    @property
    def is_narrative(self) -> bool:
        """Whether the field is a narrative, i.e. an array of translations."""
        return _is_narrative(self.names[-1], self.data_type)

    @property
    def is_scalar_list(self) -> bool:
        """Whether the field is an array other than a narrative."""
        return isinstance(self.data_type, ArrayType) and not self.is_narrative

    @property
    def values(self) -> list[Value]:
        """The candidate values for the output column; the first non-null one is used."""
        if self.is_narrative:
            return [
                Value(
                    collapse_narratives(self.sql, self.data_type.elementType), "string"
                )
            ]
        if self.is_scalar_list:
            return encode_scalars(self.sql, self.data_type.elementType)
        if isinstance(self.data_type, NumericType):
            return [Value(self.sql, "number")]
        if isinstance(self.data_type, BooleanType):
            return [Value(self.sql, "boolean")]
        if isinstance(self.data_type, MapType):
            return [Value(f"to_json({self.sql})", "string")]
        return [Value(self.sql if self.is_text else f"string({self.sql})", "string")]


class NestingLevel:
    """One nesting level of the record schema, with the SQL expressions for its objects.

    The expressions refer to the object as `item` and to its array index as `position`. Both work as lambda variables
    and as exploded columns. ``route`` holds the field path from each ancestor object to the next child list.
    """

    def __init__(
        self,
        struct: StructType,
        parent: NestingLevel | None = None,
        names: FieldPath = (),
    ):
        self.struct = struct
        self.parent = parent
        self.route: tuple[FieldPath, ...] = (*parent.route, names) if parent else ()
        self.depth = len(self.route)
        self.name = "_".join(map(step_name, chain(*self.route)))
        self.path = "/".join(map(step_name, chain(*self.route)))
        self.item = f"_item{self.depth}" if parent else RECORD_COLUMN
        self.position = f"_position{self.depth}" if parent else "CAST(NULL AS INT)"
        self.items = field(parent.item, *names) if parent else None
        self.leaves: list[LeafField] = []
        self.children: list[NestingLevel] = []
        self._add_fields(struct, ())

    def _add_fields(self, struct: StructType, prefix: FieldPath) -> None:
        for member in struct:
            names = (*prefix, member.name)
            if isinstance(member.dataType, StructType):
                self._add_fields(member.dataType, names)
            elif _is_child_list(member.name, member.dataType):
                self.children.append(
                    NestingLevel(member.dataType.elementType, self, names)
                )
            else:
                path = "/".join(map(step_name, chain(*self.route, names)))
                self.leaves.append(
                    LeafField(names, path, member.dataType, field(self.item, *names))
                )

    def walk(self) -> Iterator[NestingLevel]:
        """Yield this level and all of its descendants, depth first."""
        yield self
        for child in self.children:
            yield from child.walk()

    @property
    def lists(self) -> list[NestingLevel]:
        """The child list levels from the record down to and including this one."""
        return [*self.parent.lists, self] if self.parent else []

    @property
    def key(self) -> str:
        """The object's place in its record, such as ``result.12.indicator.3``; empty for the record."""
        segments = (
            f"{literal('.'.join(map(step_name, level.route[-1])))}, string({level.position})"
            for level in self.lists
        )
        return f"concat_ws('.', {', '.join(segments)})" if self.parent else "''"

    @property
    def has_row(self) -> str:
        """SQL predicate for whether the object gets a row: true unless it holds only child lists. Null items do too."""
        own_fields = [
            member.name
            for member in self.struct
            if not _is_child_list(member.name, member.dataType)
        ]
        conditions = [f"{self.item} IS NULL"] if self.parent else []
        return (
            " OR ".join(
                conditions
                + [f"{field(self.item, name)} IS NOT NULL" for name in own_fields]
            )
            or "false"
        )

    @cached_property
    def columns(self) -> dict[str, list[LeafField]]:
        """The leaf fields of each column at this level, in reverse order so that the last non-null field is used."""
        columns = defaultdict(list)
        for leaf in self.leaves:
            columns[leaf.column].insert(0, leaf)
        return dict(columns)

    @cached_property
    def values(self) -> dict[str, list[Value]]:
        """The candidate values for each column at this level; the first non-null one is used."""
        return {
            name: [value for leaf in leaves for value in leaf.values]
            for name, leaves in self.columns.items()
        }

    def value(self, column: str, column_type: str = "string") -> str:
        """Return SQL for a column of this level cast to a catalog type, or null if the schema has no such column."""
        return coalesce_as_type(
            self.values.get(column, [Value(NULL_STRING, "string")]), column_type
        )


def _is_narrative(name: str, data_type: DataType) -> bool:
    is_list = isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, (StructType, StringType)
    )
    return is_list and name == NARRATIVE


def _is_child_list(name: str, data_type: DataType) -> bool:
    is_list = isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    )
    return is_list and name != NARRATIVE
