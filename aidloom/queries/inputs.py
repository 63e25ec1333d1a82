"""Shared query inputs, read from a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aidloom.operators.allocation import AllocationShares
from aidloom.operators.augment import augment_transactions
from aidloom.operators.currency import CurrencyConversion, with_currency
from aidloom.operators.flatten import NestedRecords
from aidloom.operators.labels import LabelLookup
from aidloom.runtime.scratch import new_scratch_path
from aidloom.runtime.session import run_concurrently
from aidloom.sinks.store import Store
from aidloom.sources.dump import Dump
from aidloom.sources.side_files import (
    SideFiles,
    codelists_from_table,
    metadata_from_table,
)
from aidloom.sources.standard import Standard
from aidloom.sources.tables import LinkedTables, read_table

# Snapshot date of the dump, used as the default as-of date for currency conversion.
AS_OF = date(2024, 6, 30)


class Inputs:
    """Loads the input tables in ``data_dir`` in the forms that the jobs expect."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: date = AS_OF):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def new_store(self, purpose: str = "tables") -> Store:
        """Create an empty table store in a scratch directory."""
        return Store(self.spark, new_scratch_path(self.spark, purpose))

    def dump(self) -> Dump:
        """Load the dump from the ``dump_files`` table."""
        return Dump(self["dump_files"])

    def unpacked_dump(self, sample: int | None = None) -> Dump:
        """Unpack the dump, or only its first ``sample`` files, as XML files in per-publisher directories."""
        return Dump.unpack(
            self.dump().sample(sample).files, new_scratch_path(self.spark, "dump")
        )

    def unpacked_side_files(self) -> SideFiles:
        """Unpack the ``side_files`` table as files in a scratch directory."""
        return SideFiles.unpack(
            self["side_files"], new_scratch_path(self.spark, "side-files")
        )

    def standard(self) -> Standard:
        """Load the standard's schema trees."""
        return Standard.read(self["schema_nodes"])

    def codelists(self) -> DataFrame:
        """Return the codelist lookup table."""
        return codelists_from_table(self["side_files"])

    def metadata(self) -> DataFrame:
        """Return the dump timestamp and the current timestamp."""
        return metadata_from_table(self["side_files"])

    def records(self) -> NestedRecords:
        """Load the raw nested records."""
        return NestedRecords(self["raw_records"])

    def labelled_records(self) -> NestedRecords:
        """Load the raw nested records with a label lookup for their codes."""
        records_df, labels = run_concurrently(
            self.spark,
            lambda: self["raw_records"],
            lambda: LabelLookup(self.codelists()),
        )
        return NestedRecords(records_df, labels=labels)

    def linked(self) -> LinkedTables:
        """Load the five linked tables."""
        return LinkedTables.read(self.spark, self.data_dir)

    def conversion(self, rate_month: str = "recent") -> CurrencyConversion:
        """Build a USD currency converter from the exchange rates."""
        return CurrencyConversion(self["exchange_rates"], self.as_of, rate_month)

    def converted(self) -> DataFrame:
        """Return the transactions with their USD values."""
        return self.conversion().transactions(
            with_currency(self["aid_transactions"], self["activities"])
        )

    def augmented(self) -> DataFrame:
        """Return the transactions with their USD values and default sectors."""
        return augment_transactions(self.linked(), self.conversion())

    def shares(self) -> AllocationShares:
        """Compute each activity's sector and geography allocation shares."""
        return AllocationShares.of(self["activity_sectors"], self["recipient_places"])
