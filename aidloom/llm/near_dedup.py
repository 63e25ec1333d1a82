"""Near-duplicate detection with SuperMinHash LSH, exact Jaccard verification and union-find clustering.

To avoid all-pairs comparison within a bucket, each member is compared with the bucket's smallest id, the *pivot*. This
connects a cluster of any size with about one comparison per member. A bucket is resolved if all its non-pivot members
end up in the same component.

Members of unresolved buckets go through an exact similarity join, so no edge is lost. It uses prefix filtering: with
shingles ordered by rarity, the overlap of two sets is bounded by what follows their first common shingle (Xiao et al.,
"Efficient similarity joins for near duplicate detection", 2008). The sets are therefore rebucketed by their rare
shingles, which separates texts that only share a passage or fall just short of joining a cluster. In these buckets,
the members outside the largest component serve as pivots over successive rounds.

Filled-in forms have no rare shingles, so many still share a bucket. Each task therefore filters one tile of a bucket's
members against its pivots using parity bitmaps, which give a lower bound on the symmetric difference of two sets
(Sandes et al., "Bitmap filter", 2020). The task emits only the ids of the remaining pairs for exact verification.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from aidloom.llm.arrays import runs
from aidloom.llm.batches import TextBuffer, map_texts
from aidloom.llm.documents import select_id_and_text, filter_by_ids, exclude_by_ids
from aidloom.llm.superminhash import (
    required_band_count,
    compute_band_keys,
    compute_shingle_sets,
    signatures,
)
from aidloom.operators.graphs import connected_components
from aidloom.operators.grouping import summarise
from aidloom.operators.skew import Lookup, join_lookup
from aidloom.runtime.scratch import Workspace, stage, workspace

# Initial and maximum number of pivots sampled per rare-shingle bucket in each round.
FIRST_PIVOTS = 1 << 10
MAX_PIVOTS = 1 << 15
# Tile size equals the number of pivots replicated to each tile, clamped to these bounds.
MIN_ROWS_PER_TILE = 1 << 6
MEMBERS_PER_TILE = 1 << 11
PAIRS_PER_BATCH = 1 << 14
PARITY_BITS = 1 << 10
LINKS_PER_TASK = 1_000_000

_SKETCH_SCHEMA = "size BIGINT, fingerprint BINARY, buckets ARRAY<BIGINT>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Texts are split into words on ASCII whitespace, and A to Z are lowercased. Two texts are near duplicates if the
    Jaccard similarity of their sets of ``shingle_words``-word shingles is at least ``threshold``. The number of bands,
    each with ``rows_per_band`` values, is chosen so that a pair exactly at the threshold is missed with probability
    ``miss_rate``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    rows_per_band: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a (numerator, denominator) pair."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def largest_partner(self, size: str, overlap: str) -> str:
        """Return integer-only SQL for the largest size of a set that can match one of ``size``, given ``overlap``."""
        numerator, denominator = self.ratio
        return f"({numerator + denominator}L * {overlap} DIV {numerator} - {size})"

    def shingles(self, texts: TextBuffer) -> pa.Array:
        """Return the shingle set of each text."""
        sets = compute_shingle_sets(texts, self.shingle_words)
        return pa.ListArray.from_arrays(
            sets.bounds.astype(np.int32), sets.values.view(np.int64)
        )

    def sketch(self, texts: TextBuffer) -> pa.Array:
        """Return the size, 128-bit fingerprint and LSH band keys of each text's shingle set."""
        sets = compute_shingle_sets(texts, self.shingle_words)
        num_bands = required_band_count(
            self.threshold, self.rows_per_band, self.miss_rate
        )
        band_keys = compute_band_keys(
            signatures(sets, num_bands * self.rows_per_band), num_bands
        )
        fingerprints = [
            xxhash.xxh3_128_digest(sets.values[start:end])
            for start, end in pairwise(sets.bounds)
        ]
        buckets = pa.ListArray.from_arrays(
            np.arange(len(sets.bounds), dtype=np.int32) * num_bands, band_keys.ravel()
        )
        columns = [np.diff(sets.bounds), pa.array(fingerprints), buckets]
        return pa.StructArray.from_arrays(columns, ["size", "fingerprint", "buckets"])


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the document's connected component.

    A text shorter than a shingle has a single shingle of all its words. Null texts and texts without words have no
    shingles and match nothing; long texts are processed in full. Rows with the same id are treated as one document,
    which can match through any of its texts. Rows with a null id match nothing and are kept. Other columns are
    ignored, and empty input gives an empty result.
    """
    texts = select_id_and_text(docs)
    with workspace(docs.sparkSession, "near") as scratch:
        sketched = texts.select(
            "doc_id", map_texts(config.sketch, _SKETCH_SCHEMA).alias("sketch")
        )
        sketches = scratch.stage(sketched.select("doc_id", "sketch.*"))
        components = _BucketSearch(config, scratch).groups(
            texts, sketches.where("doc_id IS NOT NULL AND size > 0")
        )
        labelled = sketches.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component, doc_id) AS component_id",
            "component IS NULL AS kept",
        )
        return stage(labelled, "near")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as kept, with all their columns."""
    return exclude_by_ids(docs, group_near_duplicates(docs, config).where("NOT kept"))


class _BucketSearch:
    """Finds every near-duplicate LSH candidate pair that would merge two components. A ``node`` is a document id."""

    def __init__(self, config: SimilarityConfig, scratch: Workspace):
        self._similarity = config
        self._work = scratch

    def groups(self, texts: DataFrame, sketches: DataFrame) -> DataFrame:
        """Map each ``node`` to the smallest id in its ``component``, omitting the smallest node itself."""
        scratch = self._work
        # Deduplicate identical shingle sets first, so only one representative of each is searched.
        aggregations = {
            "node": "min(doc_id)",
            "copies": "count(*)",
            "buckets": "first(buckets)",
        }
        representatives = scratch.stage(
            summarise(sketches, ["fingerprint"], **aggregations)
        )
        duplicated = representatives.where("copies > 1").select("fingerprint", "node")
        duplicate_edges = (
            join_lookup(sketches, duplicated, "fingerprint", "doc_id")
            .where("doc_id != node")
            .select("doc_id", "node")
        )

        banded = representatives.selectExpr("explode(buckets) AS bucket", "node")
        pivots = scratch.stage(
            summarise(banded, ["bucket"], pivot="nullif(min(node), max(node))").dropna()
        )
        members = scratch.stage(
            join_lookup(banded, Lookup(pivots, hashed=True), "bucket", "node").where(
                "node > pivot"
            )
        )
        candidates = filter_by_ids(
            texts,
            members.selectExpr("explode(array(node, pivot)) AS doc_id").distinct(),
        )
        shingles_col = map_texts(self._similarity.shingles, "ARRAY<BIGINT>")
        sets = scratch.stage(
            candidates.select("doc_id", shingles_col).toDF("node", "shingles")
        )
        components = self._unite(duplicate_edges, members, sets)

        members = scratch.stage(_labelled(members, components))
        unresolved_buckets = summarise(
            members, ["bucket"], is_open="min(component) < max(component)"
        ).where("is_open")
        unresolved_nodes = (
            join_lookup(members, unresolved_buckets, "bucket", "node")
            .where("is_open")
            .select("node", "component")
        )
        sets, num_unresolved = scratch.measure(
            sets.join(unresolved_nodes.distinct(), "node"), replacing=sets
        )
        return self._settle(components, sets) if num_unresolved else components

    def _settle(self, components: DataFrame, sets: DataFrame) -> DataFrame:
        """Run an exact similarity join over ``sets`` and merge the components of all matching pairs."""
        scratch = self._work
        members = self._by_rare_shingles(sets)
        num_pivots = FIRST_PIVOTS
        while True:
            members = scratch.stage(members)
            bucket_stats = summarise(
                summarise(
                    members, ["bucket", "component"], count="count(*)", size="min(size)"
                ),
                ["bucket"],
                largest="max(struct(count, component)).component",
                outsiders="sum(count) - max(count)",
                least_size="min(size)",
                tiles=f"ceil(sum(count) / least(greatest(outsiders, {MIN_ROWS_PER_TILE}), {MEMBERS_PER_TILE}))",
            )
            is_sampled = f"pmod(xxhash64(node, outsiders), outsiders) < {num_pivots}"
            eligible = join_lookup(
                members, bucket_stats.where("outsiders > 0"), "bucket", "node"
            ).where("room >= least_size")
            is_pivot = f"IF(component = largest, NULL, {is_sampled}) AS is_pivot"
            flagged = eligible.selectExpr(*members.columns, "tiles", is_pivot)
            members, (has_pivots, has_pending) = scratch.measure(
                flagged, "array(bool_or(is_pivot), bool_or(NOT is_pivot))", members
            )
            if has_pivots:
                components = self._unite(
                    components, _generate_pivot_pairs(members, self._similarity), sets
                )
            if not has_pending:
                return components
            members = _labelled(
                members.where("is_pivot IS NOT TRUE").drop("tiles", "is_pivot"),
                components,
            )
            num_pivots = min(MAX_PIVOTS, 8 * num_pivots)

    def _by_rare_shingles(self, sets: DataFrame) -> DataFrame:
        """Assign each set a ``bucket`` per shingle that could be the rarest shared with a match in another component.

        ``room`` is the maximum size of such a match. Shingles that occur in exactly the same sets, as those of one
        phrase usually do, are collapsed into one bucket.
        """
        sets = sets.selectExpr("*", "size(shingles) AS size")
        postings = sets.selectExpr(
            "explode(shingles) AS bucket", "node", "component", "size"
        )
        frequency_expr = "IF(min(component) < max(component), count(*), NULL)"
        shingle_stats = summarise(
            postings, ["bucket"], uses=frequency_expr, holders="bit_xor(xxhash64(node))"
        )
        shared_postings = join_lookup(
            postings, self._work.stage(shingle_stats.dropna()), "bucket", "node"
        ).dropna()
        overlap_expr = "dense_rank() OVER (PARTITION BY node, size ORDER BY uses DESC, holders, bucket)"
        max_size_expr = f"{self._similarity.largest_partner('size', 'overlap')} AS room"
        ranked = shared_postings.selectExpr(
            "* EXCEPT (uses)", f"{overlap_expr} AS overlap"
        ).selectExpr("*", max_size_expr)
        members = summarise(
            ranked.where("room >= overlap"),
            ["node", "size", "component", "holders"],
            room="max(room)",
        )
        bitmaps = sets.select(
            "node",
            "size",
            arrow_udf(_parity_bits, "BINARY")("shingles").alias("parity"),
        )
        return members.withColumnRenamed("holders", "bucket").join(
            bitmaps, ["node", "size"]
        )

    def _unite(
        self, components: DataFrame, pairs: DataFrame, sets: DataFrame
    ) -> DataFrame:
        """Verify each (``node``, ``pivot``) pair on its full shingle sets and merge the components of those that match.

        Each task runs union-find on a bounded number of edges. If there are several tasks, their forests are merged.
        """
        scratch = self._work
        pairs = scratch.stage(pairs.select("node", "pivot").distinct())
        with_pivot_sets = join_lookup(
            pairs,
            sets.selectExpr("node AS pivot", "shingles AS theirs"),
            "pivot",
            "node",
        )
        max_size_expr = self._similarity.largest_partner(
            "size(shingles)", "size(array_intersect(shingles, theirs))"
        )
        verified_pairs = (
            with_pivot_sets.join(sets, "node")
            .where(f"size(theirs) <= {max_size_expr}")
            .select("node", "pivot")
        )
        edges, num_edges = scratch.measure(
            components.union(verified_pairs), replacing=components
        )
        num_partitions = 1 + num_edges // LINKS_PER_TASK
        forests = edges.repartition(num_partitions).mapInArrow(
            _union_find, "source BIGINT, target BIGINT"
        )
        merged = (
            connected_components(forests)
            if num_partitions > 1
            else forests.toDF("node", "component")
        )
        return scratch.measure(merged, replacing=edges)[0]


def _labelled(members: DataFrame, components: DataFrame) -> DataFrame:
    joined = members.drop("component").join(components, "node", "left")
    return joined.selectExpr(
        "* EXCEPT (component)", "coalesce(component, node) AS component"
    )


def _parity_bits(sets: pa.Array) -> pa.Array:
    """Return a bitmap per set with the parity of its shingle count in each hash bin.

    Shared shingles cancel out when two bitmaps are XORed.
    """
    bits = np.zeros((len(sets), PARITY_BITS), np.uint8)
    set_indices = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    np.bitwise_xor.at(bits, (set_indices, sets.flatten().to_numpy() % PARITY_BITS), 1)
    return pa.array(map(bytes, np.packbits(bits, axis=1)), pa.binary())


def _generate_pivot_pairs(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each ``node`` with the pivots from other components that pass the size and bitmap filters.

    A bucket's pivots are replicated to all its tiles.
    """
    salted = members.selectExpr("*", "pmod(xxhash64(node), tiles) AS home")
    replicated = salted.selectExpr(
        "*", "explode(IF(is_pivot, sequence(0, tiles - 1), array(home))) AS place"
    )
    tiled = replicated.selectExpr(
        "xxhash64(bucket, place) AS tile",
        *("node", "component", "size", "room", "parity"),
        "is_pivot IS TRUE AS is_pivot",
        "place = home AS is_member",
    )
    partitioned = tiled.repartition(
        int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), "tile"
    )
    return partitioned.sortWithinPartitions("tile").mapInArrow(
        partial(_filter_candidate_pairs, *config.ratio), "node LONG, pivot LONG"
    )


def _filter_candidate_pairs(
    above: int, below: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tile_slices = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*runs(batch["tile"].to_numpy()))
    )
    for _, parts in groupby(tile_slices, key=lambda part: part["tile"][0]):
        tile = pa.concat_batches(list(parts))
        parity = (
            TextBuffer.of(tile["parity"]).data.view(np.uint64).reshape(len(tile), -1)
        )
        columns = tile.drop_columns(["tile", "parity"]).columns
        node, component, size, max_size, is_pivot, is_member = (
            column.to_numpy(zero_copy_only=False) for column in columns
        )
        members = np.flatnonzero(is_member)
        pivots = np.flatnonzero(is_pivot)
        for chunk in np.array_split(
            members[:, None], 1 + len(members) * len(pivots) // PAIRS_PER_BATCH
        ):
            is_candidate = (
                (component[chunk] != component[pivots])
                & (size[chunk] <= max_size[pivots])
                & (max_size[chunk] >= size[pivots])
            )
            rows, cols = (
                is_candidate & (~is_pivot[chunk] | (node[chunk] > node[pivots]))
            ).nonzero()
            left, right = chunk[rows, 0], pivots[cols]
            hamming_distance = np.bitwise_count(parity[left] ^ parity[right]).sum(
                axis=1, dtype=np.int64
            )
            passes_filter = hamming_distance * (below + above) <= (
                size[left] + size[right]
            ).astype(np.int64) * (below - above)
            if passes_filter.any():
                yield pa.record_batch(
                    {
                        "node": node[left[passes_filter]],
                        "pivot": node[right[passes_filter]],
                    }
                )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition's edges and map each non-root node to the smallest node in its component."""
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for batch in batches:
        for edge in zip(*(column.to_pylist() for column in batch.columns)):
            low, high = sorted(map(find, edge))
            if low != high:
                parents[high] = low
    if parents:
        yield pa.record_batch(
            {"source": list(parents), "target": list(map(find, parents))}
        )
