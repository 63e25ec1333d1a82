"""Approximate substring search under word-level edit distance, using CGK embedding and bit-sampling LSH.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk: each step emits the current
word, and a random bit that depends on the step and the word decides whether to advance. Walks over similar sequences
diverge at an edit and soon realign, so a small edit distance becomes a small Hamming distance. A hash of a few
sampled steps is then likely to collide for similar sequences, and always collides for equal ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np

from aidloom.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, expand_segments
from aidloom.llm.words import HashLists

# Each item uses the largest window size that fits its shortest allowed match; longer items span several windows.
WINDOW_SIZES = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48)
MAX_STRIDE = 4
SAMPLINGS_PER_EMBEDDING = 4
MAX_EMBEDDINGS = 1_000
CALIBRATION_TRIALS = 600
VECTOR_BATCH_SIZE = 16_384
# Walks and keys use 32 bits of each word hash, which is much faster. Rare terms and edit distances use all 64.
COMPACT_DTYPE = np.int32
# A key with more entries than this, e.g. from a prompt shared by many items, is too common to identify an item.
HOT_KEY_THRESHOLD = 16
FILTER_BITS = 24
# Log2 of the slots per indexed key in the coarse and fine key filters. The coarse filter is small and therefore fast.
FILTER_SPARE_BITS = (3, 7)


@dataclass(frozen=True)
class EditTolerance:
    """The maximum edit distance between a passage and an item, and the target recall at that distance.

    Up to ``edit_share`` of the item's words may be substituted, deleted or inserted. A match with that many edits is
    found with probability ``recall``, closer matches with higher probability, and exact matches always. Each key
    samples ``sampled_steps`` steps of a walk: higher values give fewer false positives but require more embeddings.

    An item with fewer than ``least_words`` words, such as "Yes", can appear in any text by chance, so it must match
    the whole text.
    """

    edit_share: float = 0.15
    recall: float = 0.98
    sampled_steps: int = 4
    least_words: int = 4

    def __post_init__(self) -> None:
        if not (0 <= self.edit_share < 0.5 and 0 < self.recall < 1):
            raise ValueError(
                "The share of edits must be below one half, and the recall between 0 and 1"
            )

    def edits(self, words: int) -> int:
        """Return the maximum number of edits allowed for an item with the given word count."""
        return int(words * self.edit_share + 1e-9)


class CGKEmbedding:
    """A single CGK random walk, with the steps that each LSH key samples for every window size."""

    def __init__(self, number: int, sampled_steps: int):
        random = np.random.default_rng(number)
        self._coins = _random_odd_integers(random, 2 * WINDOW_SIZES[-1]).astype(
            COMPACT_DTYPE
        )
        shape = SAMPLINGS_PER_EMBEDDING, sampled_steps
        # A walk averages two steps per word. Each key samples one step per equal interval, before the expected end.
        steps = {
            size: (
                (np.arange(sampled_steps) + random.random(shape))
                * 1.8
                * size
                / sampled_steps
            ).astype(int)
            for size in WINDOW_SIZES
        }
        # Maps each step to the (window size, sampling index, weight) of every key that samples it.
        self._samples = defaultdict(list)
        for size in WINDOW_SIZES:
            for index, weight in np.ndenumerate(
                _random_odd_integers(random, shape).astype(COMPACT_DTYPE)
            ):
                self._samples[steps[size][index]].append((size, index[0], weight))
        self._last_step = {size: steps[size].max() for size in WINDOW_SIZES}

    def keys(
        self, words: np.ndarray, starts: np.ndarray, sizes: Sequence[int]
    ) -> np.ndarray:
        """Compute window keys, with a row per (size, sampling) and a column per start. All sizes share one walk."""
        keys = np.zeros(
            (len(sizes), SAMPLINGS_PER_EMBEDDING, len(starts)), COMPACT_DTYPE
        )
        keys_by_size = dict(zip(sizes, keys))
        ends = {size: starts + size for size in sizes}
        positions = starts.copy()
        word = np.empty(len(starts), COMPACT_DTYPE)
        product = np.empty(len(starts), COMPACT_DTYPE)
        for step, multiplier in enumerate(
            self._coins[: max(map(self._last_step.get, sizes)) + 1]
        ):
            words.take(positions, mode="wrap", out=word)
            for size, sampling, weight in self._samples[step]:
                if size in keys_by_size:
                    np.multiply(word, weight, out=product)
                    if step >= size:
                        product *= positions < ends[size]
                    keys_by_size[size][sampling] += product
            np.multiply(word, multiplier, out=product)
            positions += product < 0
        return keys.reshape(-1, len(starts))


class _KeyFilter:
    """Approximate membership filter on the leading bits of each key, with no false negatives."""

    def __init__(self, keys: np.ndarray, spare_bits: int):
        self._dropped_bits = 32 - min(FILTER_BITS, len(keys).bit_length() + spare_bits)
        self._is_taken = np.zeros(1 << 32 - self._dropped_bits, bool)
        self._is_taken[keys >> self._dropped_bits] = True

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        return self._is_taken.take(keys.view(np.uint32) >> self._dropped_bits)


class _RareTermFilter:
    """Index of each item's ``max_edits + 1`` rarest unigrams or bigrams. Any match leaves at least one intact."""

    def __init__(self, items: Sequence[np.ndarray], tolerance: EditTolerance):
        keys = self._keys_at(np.concatenate(items))
        bounds = lengths_to_offsets(list(map(len, items)))
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        counts = counts[inverse].reshape(keys.shape)
        selected = []
        for item_idx, (start, end) in enumerate(pairwise(bounds)):
            num_terms = tolerance.edits(end - start) + 1
            options = []
            for width in (2, 1):
                positions = np.arange(start, end - width + 1, width)
                if (
                    len(
                        positions := positions[
                            np.argsort(counts[width - 1, positions], kind="stable")[
                                :num_terms
                            ]
                        ]
                    )
                    == num_terms
                ):
                    terms = (
                        keys[width - 1, positions],
                        np.full(num_terms, item_idx),
                        positions - start,
                    )
                    options.append(
                        (
                            max(HOT_KEY_THRESHOLD, counts[width - 1, positions].max()),
                            terms,
                        )
                    )
            selected.append(min(options, key=lambda option: option[0])[1])
        terms = np.concatenate(selected, axis=1)
        self._keys, self._items, self._shifts = terms[:, terms[0].argsort()]

    @staticmethod
    def _keys_at(words: np.ndarray) -> np.ndarray:
        return np.stack(
            [words, words * GOLDEN_GAMMA.view(np.int64) + np.roll(words, -1)]
        )

    def find(
        self, words: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions that match a rare term, with each term's item index and the implied item start."""
        keys = self._keys_at(words)[:, positions].ravel()
        lower_bounds = self._keys.searchsorted(keys)
        hits, offsets = expand_segments(
            self._keys.searchsorted(keys, "right") - lower_bounds
        )
        hit_positions = np.tile(positions, 2)[hits]
        term_indices = lower_bounds[hits] + offsets
        return (
            hit_positions,
            self._items[term_indices],
            hit_positions - self._shifts[term_indices],
        )


def get_stride(words: int) -> int:
    """Return the stride, in words, between window starts for an item with the given word count."""
    return min(MAX_STRIDE, max(1, words // 3))


class ItemIndex:
    """LSH index over items, each a non-empty array of word hashes.

    Texts are scanned with strided windows, so items are indexed at every offset within the stride to compensate. The
    shortest item determines the stride, so items with different `get_stride` values are best indexed separately.
    """

    def __init__(self, items: Sequence[np.ndarray], tolerance: EditTolerance):
        self._items, self._tolerance = items, tolerance
        self._stride = get_stride(min(map(len, items)))
        self._marks = _RareTermFilter(items, tolerance)
        self._embeddings: list[CGKEmbedding] = []
        by_size = defaultdict(list)
        for item_idx, item in enumerate(items):
            max_window_size = max(
                1, len(item) - tolerance.edits(len(item)) - self._stride + 1
            )
            by_size[
                max(size for size in WINDOW_SIZES if size <= max_window_size)
            ].append(item_idx)
        self._repetitions = {
            size: self._calibrate(size, [len(items[item_idx]) for item_idx in indices])
            for size, indices in by_size.items()
        }

        entries = []
        for size, indices in by_size.items():
            words, bounds, item_indices, offsets = self._windows(
                [items[item_idx] for item_idx in indices], size
            )
            for embedding in self._embeddings[: self._repetitions[size]]:
                for keys in embedding.keys(
                    words, bounds[item_indices] + offsets, [size]
                ):
                    entries.append((keys, np.array(indices, np.int32)[item_indices]))
        keys, item_indices = map(np.concatenate, zip(*entries))
        sort_order = keys.argsort()
        self._keys = keys[sort_order]
        self._owners = item_indices[sort_order]
        self._coarse, self._fine = (
            _KeyFilter(keys, spare_bits) for spare_bits in FILTER_SPARE_BITS
        )

    def search(self, texts: HashLists) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text index, item index, minimum edit distance)`` for each item found in a text.

        An item with a key collision in a text is verified around its rare terms in that text (see `_RareTermFilter`).
        """
        words = texts.values.view(np.int64)
        radix = len(self._items) + 1
        word_to_text, _ = expand_segments(np.diff(texts.bounds))
        collisions = [word_to_text[:0]]
        compact_words = words.astype(COMPACT_DTYPE)
        for batch_start in range(0, len(words), VECTOR_BATCH_SIZE * self._stride):
            starts = np.arange(
                batch_start,
                min(len(words), batch_start + VECTOR_BATCH_SIZE * self._stride),
                self._stride,
            )
            collisions += (
                np.unique(word_to_text[positions] * radix + items)
                for positions, items in self._collisions(compact_words, starts)
            )
        collisions = np.unique(np.concatenate(collisions))
        positions, items, starts = self._marks.find(
            words, np.flatnonzero(np.isin(word_to_text, collisions // radix))
        )
        has_collision = np.isin(
            word_to_text[positions] * radix + [items, np.full_like(items, radix - 1)],
            collisions,
        ).any(axis=0)
        candidates = set(
            map(
                tuple,
                np.stack([word_to_text[positions], items, starts], axis=1)[
                    has_collision
                ].tolist(),
            )
        )

        for (text_idx, item_idx), group in groupby(
            sorted(candidates), key=lambda candidate: candidate[:2]
        ):
            item = self._items[item_idx].tolist()
            max_edits, item_words = self._tolerance.edits(len(item)), set(item)
            text_start, text_end = texts.bounds[text_idx : text_idx + 2]
            spans = merge_spans(
                (start - 2 * max_edits, start + len(item) + 2 * max_edits)
                for _, _, start in group
            )
            passages = (
                words[max(start, text_start) : min(end, text_end)].tolist()
                for start, end in spans
            )
            filtered = (
                passage
                for passage in passages
                if sum(map(item_words.__contains__, passage)) >= len(item) - max_edits
            )
            if (
                edits := min(
                    (least_edits(item, passage) for passage in filtered),
                    default=len(item),
                )
            ) <= max_edits:
                yield text_idx, item_idx, edits

    def _collisions(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield colliding window starts and item indices per embedding. Hot keys use the sentinel ``len(items)``."""
        for embedding_idx, embedding in enumerate(self._embeddings):
            sizes = [
                size
                for size, repetitions in self._repetitions.items()
                if embedding_idx < repetitions
            ]
            keys = embedding.keys(words, starts, sizes).ravel()
            (candidates,) = self._coarse.may_hold(keys).nonzero()
            candidates = candidates[self._fine.may_hold(keys[candidates])]
            lower_bounds = self._keys.searchsorted(keys[candidates])
            is_match = self._keys.take(lower_bounds, mode="clip") == keys[candidates]
            candidates = candidates[is_match]
            lower_bounds = lower_bounds[is_match]
            counts = self._keys.searchsorted(keys[candidates], "right") - lower_bounds
            hits, offsets = expand_segments(
                np.where(counts > HOT_KEY_THRESHOLD, 1, counts)
            )
            items = np.where(
                counts[hits] > HOT_KEY_THRESHOLD,
                len(self._items),
                self._owners[lower_bounds[hits] + offsets],
            )
            yield starts[candidates[hits] % len(starts)], items

    def _windows(
        self, items: Sequence[np.ndarray], size: int
    ) -> tuple[np.ndarray, ...]:
        """Return the items' words and bounds, plus the item index and offset of windows covering every alignment."""
        lengths = np.array([len(item) for item in items])
        item_indices, offsets = expand_segments(lengths - size + 1)
        is_last = offsets + size + self._stride > lengths[item_indices]
        is_selected = is_last | (offsets % max(size // 2, self._stride) < self._stride)
        return (
            np.concatenate(items).astype(COMPACT_DTYPE),
            lengths_to_offsets(lengths),
            item_indices[is_selected],
            offsets[is_selected],
        )

    def _calibrate(self, size: int, lengths: Sequence[int]) -> int:
        """Return how many embeddings reach the target recall on maximally edited random items of these lengths."""
        random = np.random.default_rng(size)
        # Capping the length is conservative: an item with many windows is easier to find than one with two.
        sampled_lengths = np.minimum(
            random.choice(sorted(lengths), CALIBRATION_TRIALS), 2 * WINDOW_SIZES[-1]
        )
        trials = [_random_odd_integers(random, length) for length in sampled_lengths]
        words, bounds, item_indices, offsets = self._windows(trials, size)
        texts = [
            np.concatenate(
                [
                    edit_fn(random, trial, self._tolerance.edits(len(trial)))
                    for trial in trials
                ]
            ).astype(COMPACT_DTYPE)
            for edit_fn in (_apply_random_edits, _apply_spaced_deletions)
        ]
        is_found = np.zeros((len(texts), len(trials)), bool)
        for embedding_idx in range(MAX_EMBEDDINGS):
            if embedding_idx == len(self._embeddings):
                self._embeddings.append(
                    CGKEmbedding(embedding_idx, self._tolerance.sampled_steps)
                )
            item_keys = self._embeddings[embedding_idx].keys(
                words, bounds[item_indices] + offsets, [size]
            )
            for text, found in zip(texts, is_found):
                text_keys = self._embeddings[embedding_idx].keys(
                    text, np.arange(0, len(text), self._stride), [size]
                )
                found[item_indices[np.isin(item_keys, text_keys).any(axis=0)]] = True
            # Reserve half of the allowed miss rate as a margin for sampling error, since there are few trials.
            if is_found.mean(axis=1).min() >= (1 + self._tolerance.recall) / 2:
                return embedding_idx + 1
        raise ValueError(f"{MAX_EMBEDDINGS} embeddings don't reach {self._tolerance}")


def least_edits(item: Sequence[int], passage: Iterable[int]) -> int:
    """Return the minimum edit distance from the item to any substring of the passage.

    Uses Myers' bit-vector algorithm (1999).
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(item):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(item)
    for word in passage:
        matches = match_masks.get(word, 0)
        diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos) | matches | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _random_odd_integers(
    random: np.random.Generator, shape: int | tuple[int, ...]
) -> np.ndarray:
    return random.integers(-(1 << 63), 1 << 63, shape) | 1


def _apply_random_edits(
    random: np.random.Generator, words: np.ndarray, edits: int
) -> np.ndarray:
    for num_deleted, num_inserted in random.choice([(1, 1), (1, 0), (0, 1)], edits):
        position = random.integers(len(words))
        words = np.concatenate(
            [
                words[:position],
                _random_odd_integers(random, num_inserted),
                words[position + num_deleted :],
            ]
        )
    return words


def _apply_spaced_deletions(
    random: np.random.Generator, words: np.ndarray, edits: int
) -> np.ndarray:
    """Delete evenly spaced words. This is the worst case for recall, since it leaves no long span intact."""
    return np.delete(
        words,
        (
            (np.arange(edits) + random.uniform(0.4, 0.6)) * len(words) / max(1, edits)
        ).astype(int),
    )


def merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start position."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
