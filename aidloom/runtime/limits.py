"""Limits on metadata collected to the driver. Exceeding a limit fails the job; results are never truncated."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from aidloom.runtime.sizing import collect_bounded


class RowLimit(NamedTuple):
    """A maximum row count that can be overridden through the Spark config key in ``setting``."""

    what: str
    setting: str
    default: int

    def collect(self, df: DataFrame) -> list[Row]:
        """Collect all rows. If the limit is exceeded, raise an error that names the config key to increase."""
        max_rows = int(df.sparkSession.conf.get(self.setting, str(self.default)))
        return collect_bounded(
            df, max_rows, f"{self.what}; raise {self.setting} to allow that"
        )


CATALOG_ROW_LIMIT = RowLimit(
    "columns in all tables", "spark.aidloom.maxFields", 200_000
)
STANDARD_NODE_LIMIT = RowLimit("nodes in the standard", "spark.aidloom.maxNodes", 5_000)
TABLE_COUNT_LIMIT = RowLimit("tables", "spark.aidloom.maxTables", 100_000)
SECTOR_CATEGORY_LIMIT = RowLimit(
    "sector categories", "spark.aidloom.maxCategories", 20_000
)
