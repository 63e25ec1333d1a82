"""Tokenize batches of texts using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
from functools import cached_property, reduce
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from aidloom.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    lengths_to_offsets,
    sliding_uint64,
    mix64,
)
from aidloom.llm.batches import TextBuffer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

PIECES_PER_LOOKUP = 1 << 16
PIECES_PER_CALL = 256

# Each cache slot holds one 64-byte entry: a piece and its length (the key), then its token ids and their count.
CACHE_SLOT_BITS = 20
_KEY_WORDS = 3
_ENTRY_WORDS = 8

# A Unicode noncharacter that delimits the pieces batched into one library call.
_SEPARATOR = "\ufdd0"
# The bytes that texts are split on, and the UTF-8 lead bytes of all non-ASCII whitespace.
_BOUNDARY_BYTES = b" \n.,"
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


class Tokenizer:
    """Caching tokenizer that matches ``encode(text, add_special_tokens=False)`` and is several times faster on prose.

    Byte-level BPE never merges across the start of a word, so texts are split there and the library only encodes
    pieces that are missing from a fixed-size cache. For other tokenizer types, texts are not split.

    The file at ``path`` (by default in ``TOKENIZER_DIR``) is read on construction and serialized with this object.
    """

    def __init__(self, path: str | None = None):
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        self._starts_word = _build_word_start_mask(json.loads(self._definition))
        self.highest_id = max(
            tokenizers.Tokenizer.from_str(self._definition).get_vocab().values()
        )
        self._id_type = np.promote_types(np.uint16, np.min_scalar_type(self.highest_id))

    def _load(self) -> tokenizers.Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        return self._load()

    @cached_property
    def _separating_library(self) -> tokenizers.Tokenizer:
        tokenizer = self._load()
        tokenizer.add_special_tokens([_SEPARATOR])
        return tokenizer

    @cached_property
    def _cache(self) -> np.ndarray:
        return np.zeros((1 << CACHE_SLOT_BITS, _ENTRY_WORDS), np.uint64)

    def encode(self, texts: TextBuffer, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and each text's offsets."""
        split_points = self._cuts(texts)
        chunks = (
            split_points[i : i + PIECES_PER_LOOKUP + 1]
            for i in range(0, len(split_points), PIECES_PER_LOOKUP)
        )
        results = [
            self._look_up(
                TextBuffer(texts.data[chunk[0] : chunk[-1]], chunk - chunk[0])
            )
            for chunk in chunks
        ]
        ids, counts = map(np.concatenate, zip(*results))
        offsets = lengths_to_offsets(counts)[
            np.searchsorted(split_points, texts.bounds)
        ]
        return np.insert(ids.astype(ID_TYPE), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _look_up(self, pieces: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces' token ids and token counts. Cache misses that fit in an entry overwrite their slots."""
        keys, slots = _compute_cache_keys(pieces)
        entries = self._cache.take(slots, axis=0)
        (misses,) = np.logical_or.reduce(
            [entries[:, word] != key for word, key in enumerate(keys)]
        ).nonzero()
        distinct_misses = pieces.to_arrow().take(misses).dictionary_encode()
        new_ids, new_offsets = self._encode_pieces(
            distinct_misses.dictionary.to_pylist()
        )
        dict_indices = distinct_misses.indices.to_numpy()

        # Gather ids from a single buffer: the fetched cache entries followed by the newly encoded ids.
        cached = entries.view(self._id_type)
        width = cached.shape[1]
        key_width = width * _KEY_WORDS // _ENTRY_WORDS
        starts = np.arange(key_width, cached.size, width)
        counts = cached[:, -1].astype(np.int64)
        starts[misses], counts[misses] = (
            cached.size + new_offsets[dict_indices],
            np.diff(new_offsets)[dict_indices],
        )
        buffer = np.concatenate([cached.ravel(), new_ids.astype(self._id_type)])
        offsets = lengths_to_offsets(counts)
        ids = buffer.take(
            (starts - offsets[:-1]).repeat(counts) + np.arange(offsets[-1])
        )

        cacheable = misses[
            (pieces.lengths[misses] < 8 * _KEY_WORDS)
            & (counts[misses] < width - key_width)
        ]
        new_entries = buffer.take(
            starts[cacheable, None] + np.arange(-key_width, width - key_width),
            mode="clip",
        )
        new_entries[:, -1] = counts[cacheable]
        new_entries.view(np.uint64)[:, :_KEY_WORDS] = np.stack(
            [key[cacheable] for key in keys], axis=1
        )
        self._cache[slots[cacheable]] = new_entries.view(np.uint64)
        return ids, counts

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces with the library, returning the concatenated ids and each piece's offsets."""
        if self._starts_word is not None and _SEPARATOR.encode() not in b" ".join(
            pieces
        ):
            joined_texts = (
                _SEPARATOR.encode().join([*batch, b""])
                for batch in batched(pieces, PIECES_PER_CALL)
            )
            ids = np.fromiter(
                chain.from_iterable(
                    _ids(self._separating_library, text) for text in joined_texts
                ),
                ID_TYPE,
            )
            (ends,) = (
                ids == self._separating_library.token_to_id(_SEPARATOR)
            ).nonzero()
            return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        ids_per_piece = [_ids(self._library, piece) for piece in pieces]
        return np.fromiter(
            chain.from_iterable(ids_per_piece), ID_TYPE
        ), lengths_to_offsets([len(ids) for ids in ids_per_piece])

    def _cuts(self, texts: TextBuffer) -> np.ndarray:
        """Return split points that no token spans, including the start and end of every text."""
        data = texts.data
        is_split = np.zeros(len(data) + 1, bool)
        is_split[texts.bounds] = True
        if self._starts_word is not None:
            spaces, newlines, *punctuation = (
                np.flatnonzero(data[1:-1] == byte) + 1 for byte in _BOUNDARY_BYTES
            )
            is_split[
                spaces[self._starts_word[data[spaces + 1]] & ~is_split[spaces + 1]]
            ] = True
            follows_visible_ascii = (data[newlines - 1] > ord(" ")) & (
                data[newlines - 1] <= ord("~")
            )
            is_split[
                newlines[follows_visible_ascii & self._starts_word[data[newlines + 1]]]
                + 1
            ] = True
            for positions in punctuation:
                is_split[positions[_IS_LETTER[data[positions - 1]]]] = True
        return np.flatnonzero(is_split)


def encode_ids_column(
    ids: np.ndarray, offsets: np.ndarray, kind: np.dtype = ID_TYPE
) -> pa.Array:
    """Encode lists of ids as a binary column readable with ``numpy.frombuffer``, by default as little-endian uint32."""
    return TextBuffer(
        ids.astype(kind, copy=False).view(np.uint8), offsets * kind.itemsize
    ).to_arrow()


def _ids(tokenizer: tokenizers.Tokenizer, text: bytes) -> list[int]:
    return tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )[0].ids


def _compute_cache_keys(pieces: TextBuffer) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each piece's cache key and slot. The key (leading bytes and length) is unique for cacheable pieces."""
    chunks = sliding_uint64(pieces.data)
    starts = pieces.bounds[:-1]
    lengths = pieces.lengths
    keys = [chunks[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")]
    for offset in range(8, 8 * _KEY_WORDS, 8):
        (longer,) = (lengths > offset).nonzero()
        keys.append(np.zeros(len(starts), np.uint64))
        keys[-1][longer] = chunks[starts[longer] + offset] & LOW_BYTE_MASKS.take(
            lengths[longer] - offset, mode="clip"
        )
    keys[-1] = keys[-1] << 8 | np.minimum(lengths, 255).view(np.uint64)
    return keys, (
        mix64(reduce(lambda acc, key: acc * GOLDEN_GAMMA + key, keys))
        >> 64 - CACHE_SLOT_BITS
    ).view(np.int64)


def _build_word_start_mask(config: dict) -> np.ndarray | None:
    """Return a mask of bytes that always start a word after a space, or ``None`` if texts can't be split safely."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    splits_on_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    spans_words = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"].encode()) & set(_BOUNDARY_BYTES)
        for token in added_tokens
    )
    if (
        not splits_on_words
        or spans_words
        or config["normalizer"]
        or config["model"].get("dropout")
    ):
        return None
    mask = np.arange(256) > ord(" ")
    mask[
        [
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token["content"].encode()[0] for token in added_tokens),
        ]
    ] = False
    return mask
