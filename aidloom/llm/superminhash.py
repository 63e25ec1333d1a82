"""Word shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np

from aidloom.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, expand_segments
from aidloom.llm.batches import TextBuffer
from aidloom.llm.words import HashLists, build_translation_table, hash_words

EMPTY_SLOT = np.iinfo(np.uint64).max
# A signature value packs a rank into its high bits and a fraction into this many low bits.
FRACTION_BITS = 40

_WHITESPACE_FOLDING = build_translation_table(b" \t\n\v\f\r")


def compute_shingle_sets(texts: TextBuffer, width: int) -> HashLists:
    """Return the sorted, distinct hashes of each text's shingles of ``width`` words.

    A text with fewer words produces a single shingle of all its words, or none if it has no words.
    """
    words = hash_words(texts, _WHITESPACE_FOLDING)
    word_counts = np.diff(words.bounds)
    # Pad each text with zeros so that short texts still fill a shingle.
    padded = np.insert(words.values, words.bounds[1:].repeat(width), 0)
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    text_indices, positions = expand_segments(shingle_counts)
    hashes = hashes[words.bounds[text_indices] + text_indices * width + positions]
    bounds = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = positions == 0
    is_first_occurrence[1:] |= hashes[1:] != hashes[:-1]
    return HashLists(
        hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[bounds]
    )


def signatures(shingle_sets: HashLists, num_slots: int) -> np.ndarray:
    """Compute a SuperMinHash signature of ``num_slots`` values for each set.

    Two signatures match in a given slot with probability equal to the Jaccard similarity of their sets.

    Each element seeds its own permutation of the slots and generates the candidate value ``rank + fraction`` for the
    slot at each rank; each slot keeps the minimum. Since an element has rank 0 in only one slot, estimates have lower
    variance than with independent hashes. All elements advance one Fisher-Yates step at a time, and a set stops once
    all its slots are filled, because later ranks cannot produce smaller values. A large set therefore takes one step.
    """
    set_sizes = np.diff(shingle_sets.bounds)
    min_hashes = np.full((len(set_sizes), num_slots), EMPTY_SLOT)
    rng_states = shingle_sets.values
    set_indices = np.repeat(np.arange(len(set_sizes)), set_sizes)
    permutations = row_offsets = None
    for rank in range(num_slots):
        rng_states = rng_states + GOLDEN_GAMMA
        random_bits = mix64(rng_states)
        swap_indices = rank + (
            (random_bits >> FRACTION_BITS) * (num_slots - rank) >> 64 - FRACTION_BITS
        ).view(np.int64)
        slots = permutations[row_offsets + swap_indices] if rank else swap_indices
        np.minimum.at(
            min_hashes.ravel(),
            set_indices * num_slots + slots,
            random_bits & (1 << FRACTION_BITS) - 1 | rank << FRACTION_BITS,
        )

        (active,) = (min_hashes.max(axis=1) == EMPTY_SLOT)[set_indices].nonzero()
        if not len(active):
            break
        rng_states = rng_states[active]
        set_indices = set_indices[active]
        swap_indices = swap_indices[active]
        if rank:
            row_offsets = row_offsets[active]
        else:
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots)),
                len(set_indices),
            )
            row_offsets = np.arange(len(set_indices)) * num_slots
        permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
    return min_hashes


def required_band_count(similarity: float, rows_per_band: int, miss_rate: float) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most ``miss_rate`` at this similarity."""
    collision_probability = similarity**rows_per_band
    return (
        1
        if collision_probability >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_probability))
    )


def compute_band_keys(signature_matrix: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeding with the band index so that keys differ between bands."""
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for values in np.split(
        signature_matrix, signature_matrix.shape[1] // num_bands, axis=1
    ):
        keys = mix64(keys + values)
    return keys.view(np.int64)
