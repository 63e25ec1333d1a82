"""SQL expressions that extract lineage metadata from dataset paths and row links."""

from __future__ import annotations


def prefix(path: str = "path") -> str:
    """Extract the publisher prefix, which is the name of the file's parent directory."""
    return f"split_part({path}, '/', -2)"


def filename(path: str = "path") -> str:
    """Extract the file name from the path."""
    return f"substring_index({path}, '/', -1)"


def dataset(path: str = "path") -> str:
    """Extract the dataset name, which is the file name without its last extension."""
    return f"regexp_replace({filename(path)}, '(?<=.)[.][^.]*$', '')"


def position(link: str = "_link") -> str:
    """Extract a child row's index among its siblings from the numeric suffix of its link."""
    return f"try_cast(substring_index({link}, '.', -1) AS BIGINT)"


# Sort keys that order the files of one kind when numbering their records.
RECORD_SORT_KEYS = (prefix(), filename(), "path")
