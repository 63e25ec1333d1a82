"""Finding license notices and texts anywhere in documents, with built-in functions only.

A text is cut into overlapping windows of word pairs, and each template into pieces short enough that a copy of one lies
wholly within some window. That bounds their Jaccard similarity from below, and the MinHash bands are set from the
bound. Where a window and a piece share a band, the template's exact containment in the words around decides.

Only the templates' bands are broadcast, a bounded block at a time, and only the passages around hits are shuffled.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, lit

from aidloom.functions.sql import array_of, literal
from aidloom.llm.license_templates import EVIDENCE, LICENSE_TEMPLATES, LicenseTemplate
from aidloom.operators.grouping import summarise
from aidloom.operators.skew import SIDE_TABLE_BYTES, join_lookup
from aidloom.runtime.scratch import stage, stage_and_observe
from aidloom.runtime.sizing import create_local_df, ensure_min_parallelism

SHINGLE_WORDS = 2
WINDOW_SHINGLES = 10
PIECE_SHINGLES = 3
STRIDE = WINDOW_SHINGLES - PIECE_SHINGLES + 1
# Bands get several rows, and so fewer false candidates, only while the signature stays this short.
SIGNATURE_HASHES = 128
BANDS_PER_BLOCK = 500_000
# In a template of up to this many words, a single changed one may name another license. So none may be changed.
VERBATIM_WORDS = 12

# A version such as 2.1 is one word, and 2.0 is the same as 2.
_WORD_PATTERN = literal(r"(\p{L}+|\p{N}+(?:\.(?!0\b)\p{N}+)*+)(?:\.0\b)?")
_WORDS_EXPR = (
    f"regexp_extract_all(replace(lower(text), 'licence', 'license'), {_WORD_PATTERN})"
)
_SHINGLE_COUNT_EXPR = f"(size(words) - {SHINGLE_WORDS - 1})"
_SHINGLES_EXPR = f"transform(sequence(1, {_SHINGLE_COUNT_EXPR}), at -> array_join(slice(words, at, {SHINGLE_WORDS}), ' '))"
_HASH_COLUMNS = [f"hash_{place}" for place in range(WINDOW_SHINGLES)]


class LSHBanding(NamedTuple):
    """``bands`` of ``rows`` minima each."""

    bands: int
    rows: int

    @classmethod
    def to_find(cls, similarity: float, miss_rate: float) -> LSHBanding:
        """The most selective banding in which sets of this similarity share no band with at most this probability."""
        options = [
            cls(math.ceil(math.log(miss_rate) / math.log1p(-(similarity**rows))), rows)
            for rows in (3, 2, 1)
        ]
        return next(
            option
            for option in options
            if option.bands * option.rows <= SIGNATURE_HASHES or option.rows == 1
        )

    def with_keys(self, sets: DataFrame) -> DataFrame:
        """Repeat rows of shingle hashes once per band, with its ``key``. Only scalar expressions are involved."""
        generator = random.Random(0)
        factors = [
            [generator.getrandbits(31) | 1 for _ in range(self.rows)]
            for _ in range(self.bands)
        ]
        banded = sets.select("*", explode(lit(factors)).alias("factors"))
        minima = (
            f"least({', '.join(f'{value} * factors[{row}] & {(1 << 31) - 1}' for value in _HASH_COLUMNS)})"
            for row in range(self.rows)
        )
        return banded.selectExpr(
            "* EXCEPT (factors)", f"xxhash64(factors[0], {', '.join(minima)}) AS key"
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    containment: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """One row per ``doc_id`` and ``license`` found in its text, with the best ``containment`` and ``evidence``.

    A template matches if that share of its shingles lies in one passage, and its required words stand there unchanged;
    in a short one all are required. Any intact piece of it is retrieved with a probability of ``1 - miss_rate``. A
    match is left out if another of the document explains all its shingles and more, or the same ones better. So a
    license's text doesn't count for those that it only names. Matches that tie are all reported.

    Null and empty texts have no license, and long ones are scanned in full. Rows that share an id, null included, are
    one document. Other columns are ignored, and no documents or no templates give no rows.
    """
    known = _prepared(docs, templates)
    texts = ensure_min_parallelism(docs.select("doc_id", "text")).selectExpr(
        "doc_id", f"{_WORDS_EXPR} AS words"
    )
    wanted = known.selectExpr(
        "* EXCEPT (words)", f"array_distinct({_SHINGLES_EXPR}) AS wanted"
    )
    passages = join_lookup(
        _find_candidate_passages(texts, known, miss_rate),
        wanted,
        "template",
        "doc_id",
        SIDE_TABLE_BYTES,
    )
    compared = passages.where(
        f"contains({_join_with_padding('words')}, required)"
    ).selectExpr(
        "*",
        f"array_intersect(wanted, {_SHINGLES_EXPR}) AS shingles",
        "size(shingles) / size(wanted) AS containment",
    )
    matches = compared.where(f"containment >= {containment}D")
    best = summarise(
        matches,
        ["doc_id", "template"],
        match="max(struct(containment, shingles, license, strength))",
    )
    explains = """
        size(array_except(own.shingles, other.shingles)) = 0
        AND (size(other.shingles) > size(own.shingles) OR other.containment > own.containment)"""
    found = summarise(best, ["doc_id"], matches="collect_list(match)").selectExpr(
        "doc_id",
        f"inline(filter(matches, own -> NOT exists(matches, other -> {explains})))",
    )
    figures = {
        "containment": "max(containment)",
        "evidence": f"{array_of(map(literal, EVIDENCE))}[max(strength)]",
    }
    return summarise(
        found.where("license IS NOT NULL"), ["doc_id", "license"], **figures
    )


def _prepared(docs: DataFrame, templates: Sequence[LicenseTemplate]) -> DataFrame:
    """Each ``template`` with its ``license``, ``strength`` of evidence, ``words`` and the ``required`` ones as text."""
    rows = (
        (n, own.license, EVIDENCE.index(own.evidence), [own.text, own.required])
        for n, own in enumerate(templates)
    )
    listed = create_local_df(
        docs.sparkSession,
        rows,
        "template INT, license STRING, strength INT, texts ARRAY<STRING>",
    )
    required = _join_with_padding(
        f"texts[IF(size(texts[0]) <= {VERBATIM_WORDS}, 0, 1)]"
    )
    split = listed.withColumn(
        "texts", expr(f"transform(texts, text -> {_WORDS_EXPR})")
    ).coalesce(1)
    known = split.selectExpr(
        "* EXCEPT (texts)", "texts[0] AS words", f"{required} AS required"
    )
    known, too_short = stage_and_observe(
        known, "templates", f"count_if({_SHINGLE_COUNT_EXPR} < 1)"
    )
    if too_short:
        raise ValueError(f"A template needs at least {SHINGLE_WORDS} words")
    return known


def _find_candidate_passages(
    texts: DataFrame, templates: DataFrame, miss_rate: float
) -> DataFrame:
    """The ``words`` around each place of a document where a window shares a band with a piece of a ``template``."""
    uses = "collect_set(struct(template, size(words) AS span))"
    pieces = summarise(_windows(templates, PIECE_SHINGLES, 1), _HASH_COLUMNS, uses=uses)
    pieces = pieces.selectExpr(
        "*", f"array_distinct(array({', '.join(_HASH_COLUMNS)})) AS piece"
    )
    count, smallest = pieces.selectExpr(
        "count(*)", f"coalesce(min(size(piece)), {PIECE_SHINGLES})"
    ).first()
    banding = LSHBanding.to_find(smallest / WINDOW_SHINGLES, miss_rate)
    blocks = max(1, math.ceil(count * banding.bands / BANDS_PER_BLOCK))
    windows = banding.with_keys(_windows(texts, WINDOW_SHINGLES, STRIDE))

    def around_hits(block: int) -> DataFrame:
        index = banding.with_keys(
            pieces.where(f"pmod(hash(piece), {blocks}) = {block}")
        ).select("key", "piece", "uses")
        hits = windows.join(broadcast(index), "key")
        for place in range(PIECE_SHINGLES):
            hits = hits.where(
                f"coalesce(get(piece, {place}), piece[0]) IN ({', '.join(_HASH_COLUMNS)})"
            )
        # Passages start at multiples of the template's length, so that all hits in one copy give the same few.
        passage = f"slice(words, 1 + int(greatest(0, start DIV span - 1) * span), 3 * span + {WINDOW_SHINGLES})"
        return (
            hits.selectExpr("*", "inline(uses)")
            .selectExpr("doc_id", "template", f"{passage} AS words")
            .distinct()
        )

    earlier = [stage(around_hits(block), "passages") for block in range(1, blocks)]
    return reduce(DataFrame.union, earlier, around_hits(0))


def _join_with_padding(words: str) -> str:
    return f"concat_ws(' ', '', {words}, '')"


def _windows(texts: DataFrame, shingles: int, stride: int) -> DataFrame:
    """One row per window of ``words``, with its ``start`` and 31-bit hashes, of which the last fills the rest."""
    last_start = f"greatest(0, {_SHINGLE_COUNT_EXPR} - {shingles - stride + 1})"
    windows = texts.selectExpr(
        "*", f"explode(sequence(0, {last_start}, {stride})) AS start"
    )
    hashes = []
    for place, name in enumerate(_HASH_COLUMNS):
        first = f"least(start + {min(place, shingles - 1)}, {_SHINGLE_COUNT_EXPR} - 1)"
        words = ", ".join(
            f"get(words, {first} + {word})" for word in range(SHINGLE_WORDS)
        )
        hashes.append(f"shiftrightunsigned(xxhash64({words}), 33) AS {name}")
    return windows.selectExpr("*", *hashes)
