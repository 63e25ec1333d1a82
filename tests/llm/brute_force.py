"""Brute-force reference implementations of the corpus operators, over lists of (id, text) tuples."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from fractions import Fraction
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from aidloom.llm.tokens import DEFAULT_VOCABULARY


def by_id(row: Sequence) -> tuple:
    return row[0] is None, row[0] or 0


@cache
def library_tokenizer(name: str = DEFAULT_VOCABULARY) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_token_ids(
    text: str | None, end_id: int, name: str = DEFAULT_VOCABULARY
) -> list[int]:
    return [
        *library_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(1, len(words) - 4))
        if words
    }


def find_near_duplicate_groups(rows: Sequence[tuple], threshold: str) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    groups, min_similarity = {doc_id: {doc_id} for doc_id, _ in rows}, Fraction(
        threshold
    )
    for (id_a, set_a), (id_b, set_b) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        overlap = len(set_a & set_b)
        if (
            overlap
            and overlap >= min_similarity * (len(set_a) + len(set_b) - overlap)
            and groups[id_a] is not groups[id_b]
        ):
            merged = groups[id_a] | groups[id_b]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_set), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingle_set in shingle_sets
    ]


def remove_repeated_substrings(rows: Sequence[tuple], width: int) -> list[tuple]:
    seen, results = set(), {}
    for row in sorted(set(rows), key=by_id):
        data = (row[1] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[row] = (
            row[0],
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return [results[row] for row in rows]


def least_edits(pattern: Sequence, text: Sequence) -> int:
    distances = [0] * (len(text) + 1)
    for pattern_word in pattern:
        prev_row = distances
        distances = [distances[0] + 1]
        for i, word in enumerate(text):
            distances.append(
                min(
                    prev_row[i] + (word != pattern_word),
                    prev_row[i + 1] + 1,
                    distances[i] + 1,
                )
            )
    return min(distances)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())
