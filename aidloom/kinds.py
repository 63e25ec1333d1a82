"""Definitions of the record kinds that publishers report and their table-specific settings."""

from __future__ import annotations

from dataclasses import dataclass

# Prefix of the XML tags that include the standard's name; see `tag_aliases`.
TAG_STEM = "aid"


@dataclass(frozen=True)
class TypedList:
    """A list whose items are pivoted into columns of the parent record, one column per item type."""

    name: str
    type_field: str
    value_field: str
    columns: tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class RecordKind:
    """Table and XML tag settings for one kind of record.

    ``name`` is both the ``filetype`` of its records and the name of its main table. Child tables are prefixed with
    ``table_prefix`` and include the record's ``inherited`` columns. The tags apply only to records read from XML.
    """

    name: str
    root_tag: str = ""
    record_tag: str = ""
    identifier_tag: str = ""
    table_prefix: str = ""
    inherited: tuple[str, ...] = ()
    lifted: TypedList | None = None

    @property
    def raw_table(self) -> str:
        """Name of the table that stores the raw nested records."""
        return f"_raw_{self.name}"

    @property
    def link_column(self) -> str:
        """Name of the foreign key column that links each row to its record."""
        return f"_link_{self.name}"


# Maps the standard's activity date types to column names.
ACTIVITY_DATES = TypedList(
    name="activity-date",
    type_field="@type",
    value_field="@iso-date",
    columns=(
        ("1", "plannedstart"),
        ("2", "actualstart"),
        ("3", "plannedend"),
        ("4", "actualend"),
    ),
)

ACTIVITY = RecordKind(
    name="activity",
    root_tag="aid-activities",
    record_tag="aid-activity",
    identifier_tag="aid-identifier",
    inherited=("aididentifier", "reportingorg_ref"),
    lifted=ACTIVITY_DATES,
)

ORGANISATION = RecordKind(
    name="organisation",
    root_tag="aid-organisations",
    record_tag="aid-organisation",
    identifier_tag="organisation-identifier",
    table_prefix="organisation_",
)

KINDS = (ACTIVITY, ORGANISATION)


def tag_aliases(stem: str) -> dict[str, str]:
    """Map the tags of a dump that uses a different prefix to their canonical tags."""
    tags = [
        tag
        for kind in KINDS
        for tag in (kind.root_tag, kind.record_tag, kind.identifier_tag)
    ]
    aliases = {
        stem + tag.removeprefix(TAG_STEM): tag
        for tag in tags
        if tag.startswith(f"{TAG_STEM}-")
    }
    return {alias: tag for alias, tag in aliases.items() if alias != tag}
