"""Human-readable labels for coded values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aidloom.operators.layout import LeafField, NestingLevel
from aidloom.operators.skew import SIDE_TABLE_BYTES, join_lookup
from aidloom.runtime.scratch import stage_and_observe

LABEL_SUFFIX = "name"


def code_key(path: str, code: str) -> str:
    """Build the SQL expression for a coded value's join key."""
    return f"concat({path}, ' ', {code})"


class LabelLookup:
    """A code lookup table (``path``, ``code``, ``name``), staged for reuse across joins.

    It is materialised once, so its size is known before it is broadcast. Codes match on path and exact value,
    regardless of vocabulary.
    """

    def __init__(self, lookup: DataFrame):
        self.lookup, paths = stage_and_observe(lookup, "codes", "collect_set(path)")
        self._paths = frozenset(paths)
        self._named = self.lookup.where("name != ''")

    def columns(self, level: NestingLevel) -> dict[str, LeafField]:
        """Map each label column of a level to the coded leaf field it describes."""
        coded_leaves = {
            leaf.column + LABEL_SUFFIX: leaf
            for leaf in level.leaves
            if leaf.is_text and leaf.path in self._paths
        }
        return {
            name: leaf
            for name, leaf in coded_leaves.items()
            if name not in level.columns
        }

    def attach(
        self, df: DataFrame, key: str, column: str, salt_by: str, label: str = "name"
    ) -> DataFrame:
        """Add the ``label`` for a `code_key` as a column. A single join key lets a plan's joins share one broadcast."""
        labels = self._named.selectExpr(
            f"{code_key('path', 'code')} AS _code_key", f"{label} AS {column}"
        )
        keyed = df.selectExpr("*", f"{key} AS _code_key")
        return join_lookup(keyed, labels, "_code_key", salt_by, SIDE_TABLE_BYTES).drop(
            "_code_key"
        )
