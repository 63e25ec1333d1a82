"""Filter URLs against allowlists and blocklists of any size.

A rule is a host plus a path prefix, such as ``example.com/en/``, and matches that host and all its subdomains. Rules
are stored in two `DigestArray`s. The first maps each domain that has rules to their path lengths, so a URL costs one
lookup per domain suffix plus one for each of those lengths. Pages are never shuffled.
"""

from __future__ import annotations

import json
import posixpath
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
)

from aidloom.llm.arrays import lengths_to_offsets, runs, expand_segments
from aidloom.llm.batches import TextBuffer, byte_lengths
from aidloom.llm.digest_array import ENTRIES_PER_SHARD, DigestArray, write_digest_array
from aidloom.operators.grouping import summarise
from aidloom.runtime.files import create_text, exists, qualify_uri, read_text
from aidloom.runtime.scratch import workspace
from aidloom.runtime.session import map_concurrently

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "rule STRING, verdict STRING"

_METADATA_FILE = "rules.json"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_NEEDS_NORMALIZATION_PATTERN = r"%|\\|/[./]"
_BEST_RULE_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})


@dataclass(frozen=True)
class UrlRules:
    """A stored rule set: ``hosts`` maps each host to its rules' path lengths, ``verdicts`` each rule to its verdict.

    With ``plain_paths``, both rule paths and URL paths are normalized before matching (see `normalize_path`).
    """

    hosts: DigestArray
    verdicts: DigestArray
    longest_host: int
    plain_paths: bool = False

    def best_rules(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        """Return the longest matching ``rule`` and its ``verdict`` for each host and path, or null if none matches."""
        row_indices, domains = _expand_domain_suffixes(
            TextBuffer.of(hosts), self.longest_host
        )
        matched_domains, path_lengths = self.hosts.find(domains)
        if path_lengths is None:
            return pa.nulls(len(hosts), _BEST_RULE_TYPE)

        domain_indices = matched_domains[
            pc.list_parent_indices(path_lengths).to_numpy()
        ]
        lengths = path_lengths.flatten().to_numpy()
        full_paths = TextBuffer.of(
            _normalize_paths(paths, is_whole=True) if self.plain_paths else paths
        )
        is_within_path = lengths <= full_paths.lengths[row_indices[domain_indices]]
        domain_indices = domain_indices[is_within_path]
        lengths = lengths[is_within_path]
        prefixes = _extract_substrings(
            full_paths.data, full_paths.bounds[row_indices[domain_indices]], lengths
        )
        candidates = pc.binary_join_element_wise(
            domains.take(domain_indices), prefixes, b""
        )
        match_indices, verdicts = self.verdicts.find(candidates)
        if verdicts is None:
            return pa.nulls(len(hosts), _BEST_RULE_TYPE)

        rules = candidates.take(match_indices)
        match_rows = row_indices[domain_indices[match_indices]]
        priority_order = np.lexsort(
            (lengths[match_indices], -byte_lengths(rules), match_rows)
        )
        best_matches = priority_order[runs(match_rows[priority_order])[0]]
        match_by_row = np.full(len(hosts), -1)
        match_by_row[match_rows[best_matches]] = best_matches
        matches = pa.StructArray.from_arrays(
            [rules.cast(pa.string()), verdicts], fields=list(_BEST_RULE_TYPE)
        )
        return matches.take(pa.array(match_by_row, mask=match_by_row < 0))


def normalize_path(path: str, is_whole: bool = True) -> str:
    """Normalize a URL path as a server would.

    Percent-escapes are decoded once, backslashes become slashes, and empty and dot segments are resolved. Invalid UTF-8
    becomes U+FFFD. If ``is_whole`` is false, the path is treated as a prefix, so trailing dots are preserved.
    """
    decoded = unquote(path).replace("\\", "/")
    folder, _, name = decoded.rpartition("/")
    if is_whole and name in (".", ".."):
        folder, name = decoded, ""
    return posixpath.join(posixpath.normpath("/" + folder.lstrip("/")), name)


def read_rule_list(spark: SparkSession, path: str, verdict: str = BLOCK) -> DataFrame:
    """Read one rule per line from text files and give them all the same verdict. ``#`` starts a comment."""
    rule = regexp_extract("value", r"^\s*([^\s#]*)", 1)
    return (
        spark.read.text(path)
        .select(rule.alias("rule"), lit(verdict).alias("verdict"))
        .where("rule != ''")
    )


def write_url_rules(
    rules: DataFrame,
    folder: str,
    entries_per_shard: int = ENTRIES_PER_SHARD,
    key_bits: int = 64,
    plain_paths: bool = False,
) -> UrlRules:
    """Write rows of ``rule`` and ``verdict`` (allow or block) to a new folder.

    A rule's host ends at the first slash, and its ASCII letters are lowercased. Rows with a null or no host are
    skipped, and any other verdict raises an error. If a rule appears with both verdicts, block takes precedence.

    Paths are compared verbatim unless ``plain_paths`` is set. In that case ``/%65n/`` and ``/x/../en/`` can't bypass a
    rule for ``/en/``, an empty URL path is treated as ``/``, and rules that normalize identically are deduplicated.
    """
    spark = rules.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    host = _lower_ascii(substring_index("rule", "/", 1))
    parsed_df = rules.select(
        host.alias("host"),
        regexp_extract("rule", "(?s)/.*", 0).alias("path"),
        "verdict",
    ).dropna()
    if plain_paths:
        parsed_df = parsed_df.withColumn(
            "path", arrow_udf(_normalize_path_prefixes, "STRING")("path")
        )
    valid_verdict_expr = f"bool_and(verdict IN ('{ALLOW}', '{BLOCK}'))"
    with workspace(spark, "url-rules") as scratch:
        distinct_df, (longest_host, all_verdicts_valid) = scratch.measure(
            summarise(
                parsed_df.where("host != ''"),
                ["host", "path"],
                verdict="max(verdict)",
                known=valid_verdict_expr,
            ),
            "struct(coalesce(max(octet_length(host)), 0), count_if(NOT known) = 0)",
        )
        if not all_verdicts_valid:
            raise ValueError(f"A verdict is either {ALLOW!r} or {BLOCK!r}")
        entry_dfs = [
            summarise(
                distinct_df.selectExpr("host AS text", "path"),
                ["text"],
                payload="collect_set(octet_length(path))",
            ),
            distinct_df.selectExpr("concat(host, path) AS text", "verdict AS payload"),
        ]
        arrays = map_concurrently(
            spark,
            lambda df: write_digest_array(df, folder, entries_per_shard, key_bits),
            entry_dfs,
        )
    shards = [[array.files, array.first_keys, array.bits] for array in arrays]
    metadata = {"longest_host": longest_host, "plain_paths": plain_paths}
    create_text(
        spark, f"{folder}/{_METADATA_FILE}", json.dumps({"arrays": shards, **metadata})
    )
    return UrlRules(*arrays, **metadata)


def open_url_rules(spark: SparkSession, folder: str) -> UrlRules:
    """Open a rule set written by `write_url_rules`."""
    metadata = json.loads(read_text(spark, f"{folder}/{_METADATA_FILE}"))
    uri = qualify_uri(spark, folder)
    return UrlRules(
        *(DigestArray(uri, *array) for array in metadata.pop("arrays")), **metadata
    )


def classify_urls(
    pages: DataFrame, rules: UrlRules, default: str = ALLOW, bare_hosts: bool = True
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the longest matching ``rule``, and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path runs
    from there to ``?`` or ``#``. With ``bare_hosts``, user info, port and trailing dot are stripped from the host. Ties
    between rules of equal byte length go to the longer host. If no rule matches, the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Long URLs are not truncated.
    Rows are classified independently, so duplicates are kept and empty input gives empty output. Existing columns with
    any of the four names are overwritten.
    """
    return pages.withColumns(_build_verdict_columns(rules, default, bare_hosts))


def drop_blocked(
    pages: DataFrame, rules: UrlRules, default: str = ALLOW, bare_hosts: bool = True
) -> DataFrame:
    """Return the rows that `classify_urls` allows, with their columns unchanged."""
    return pages.where(
        _build_verdict_columns(rules, default, bare_hosts)["verdict"] == ALLOW
    )


def _build_verdict_columns(
    rules: UrlRules, default: str, bare_hosts: bool
) -> dict[str, Column]:
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"A verdict is either {ALLOW!r} or {BLOCK!r}")
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    if bare_hosts:
        host = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    host = _lower_ascii(host)

    def best_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return rules.best_rules(hosts, paths)

    best_match = arrow_udf(best_rules, RULES_SCHEMA)(host, path)
    return {
        "host": host,
        "path": path,
        "rule": best_match["rule"],
        "verdict": coalesce(best_match["verdict"], lit(default)),
    }


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _normalize_paths(paths: pa.Array, is_whole: bool) -> pa.Array:
    """Normalize an array of paths, calling `normalize_path` only on the few that it could change."""
    may_change = pc.match_substring_regex(
        paths,
        (
            f"^$|{_NEEDS_NORMALIZATION_PATTERN}"
            if is_whole
            else _NEEDS_NORMALIZATION_PATTERN
        ),
    )
    normalized = [
        normalize_path(path, is_whole) for path in paths.filter(may_change).to_pylist()
    ]
    return pc.replace_with_mask(paths, may_change, pa.array(normalized, paths.type))


def _normalize_path_prefixes(paths: pa.Array) -> pa.Array:
    return _normalize_paths(paths, is_whole=False)


def _expand_domain_suffixes(
    hosts: TextBuffer, max_length: int
) -> tuple[np.ndarray, pa.Array]:
    """Return row indices and domains for each host and its parent domains, skipping any longer than ``max_length``."""
    dots = np.flatnonzero(hosts.data == ord("."))
    row_indices = np.concatenate(
        [np.arange(len(hosts.lengths)), hosts.bounds.searchsorted(dots, "right") - 1]
    )
    starts = np.concatenate([hosts.bounds[:-1], dots + 1])
    lengths = hosts.bounds[row_indices + 1] - starts
    may_match = lengths <= max_length
    return row_indices[may_match], _extract_substrings(
        hosts.data, starts[may_match], lengths[may_match]
    )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    segment_indices, positions = expand_segments(lengths)
    return TextBuffer(
        data[starts[segment_indices] + positions], lengths_to_offsets(lengths)
    ).to_arrow()
