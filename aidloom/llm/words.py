"""Split batches of texts into words, each represented by a 64-bit hash."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from aidloom.llm.arrays import GOLDEN_GAMMA, LOW_BYTE_MASKS, sliding_uint64, mix64
from aidloom.llm.batches import TextBuffer

SPACE = ord(" ")
# Words up to this length use vectorized hashing, eight bytes at a time; the rare longer ones are hashed individually.
SHORT_WORD_BYTES = 32

_PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


class HashLists(NamedTuple):
    """Flattened lists of 64-bit hashes: list ``n`` is ``values[bounds[n]:bounds[n + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray


def build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps the separators to spaces."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


def hash_words(texts: TextBuffer, table: bytes) -> HashLists:
    """Translate each text with ``table`` (see `build_translation_table`), split on spaces and hash the words."""
    data = np.frombuffer(texts.data.tobytes().translate(table), np.uint8)
    in_word = np.pad(data != SPACE, 1)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[texts.bounds] = True
    (starts,) = (is_boundary & in_word[1:]).nonzero()
    (ends,) = (is_boundary & in_word[:-1]).nonzero()
    lengths = ends - starts

    chunks = sliding_uint64(data)
    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_GAMMA
        ^ chunks[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
    )
    for offset in range(8, SHORT_WORD_BYTES, 8):
        (longer,) = (lengths > offset).nonzero()
        chunk = chunks[starts[longer] + offset] & LOW_BYTE_MASKS.take(
            lengths[longer] - offset, mode="clip"
        )
        hashes[longer] = mix64(hashes[longer] ^ chunk)
    for i in np.flatnonzero(lengths > SHORT_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return HashLists(hashes, np.searchsorted(starts, texts.bounds))


def hash_normalized_words(texts: TextBuffer) -> HashLists:
    """Hash each text's lowercased alphanumeric runs. In scripts written without spaces, each character is a word."""
    decoded = pa.array(
        [text.decode(errors="replace") for text in texts.to_arrow().to_pylist()],
        pa.string(),
    )
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(decoded), _NON_ASCII_PUNCTUATION_PATTERN, " "
    )
    return hash_words(
        TextBuffer.of(
            pc.replace_substring_regex(normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        ),
        build_translation_table(_PUNCTUATION),
    )
