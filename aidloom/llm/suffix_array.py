"""Suffix array construction by grouping (Baier, "Linear-time suffix sorting", 2016), vectorized across groups.

The first phase groups suffixes by their longest Lyndon prefix. It starts with one group per first byte and processes
the groups in descending order: each member appends its prefix to that of the previous smaller suffix (its parent),
which moves to a new group at the top of its old one. The second phase emits the groups in ascending order and sorts
each by the suffixes that follow the common prefix, which are smaller and therefore already ranked. No renaming or
recursive sorting is needed.

A group is identified by its first slot in the suffix array. Adjacent groups with no pointers into each other are
processed in a single step, which is what makes this fast in NumPy. Pointers into singleton groups are ignored, since
appending a prefix cannot move their only member. Otherwise, a sorted list would take one step per entry.
"""

from __future__ import annotations

import numpy as np

from aidloom.llm.arrays import lengths_to_offsets, runs

# Bounds on how many slots each step scans for groups to batch together. A longer scan is too often wasted work.
MIN_LOOKAHEAD = 256
MAX_LOOKAHEAD = 4096


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte string in lexicographic order."""
    groups = _LyndonGroups(data)
    groups.refine()
    return groups.emit()


class _LyndonGroups:
    """Suffix groups for one text. Position -1, or ``len(data)``, is a sentinel smaller than every suffix."""

    def __init__(self, data: np.ndarray):
        self.length = length = len(data)
        counts = np.bincount(data, minlength=256)
        first_slots = lengths_to_offsets(counts)[:-1]
        self.order = np.argsort(data, kind="stable")
        self.slot = np.empty(length, np.intp)
        self.slot[self.order] = np.arange(length)
        self.group = np.append(first_slots[data], -1)
        self.size = np.zeros(length, np.intp)
        self.size[first_slots[counts > 0]] = counts[counts > 0]
        # Links to the nearest position on each side whose group is unprocessed, and therefore smaller or equal.
        self.previous = np.arange(-1, length)
        self.next = np.arange(1, length + 2)
        # Number of times a suffix's Lyndon prefix repeats immediately after it. ``next`` ends up past those repeats.
        self.repeats = np.zeros(length, np.intp)

    def refine(self) -> None:
        """Refine the groups in descending order until all suffixes in a group have the same Lyndon prefix."""
        top, batch_size = self.length, 0
        while top:
            members = self._highest_groups(
                top, min(MAX_LOOKAHEAD, MIN_LOOKAHEAD + batch_size + batch_size // 2)
            )
            batch_size = len(members)
            top -= batch_size
            self._append_to_parents(np.sort(members), top)

    def _highest_groups(self, top: int, lookahead: int) -> np.ndarray:
        """Return the members of the next batch of groups below slot ``top`` that cannot split one another."""
        low = min(max(top - lookahead, 0), self.group[self.order[top - 1]])
        members = self.order[low:top]
        if len(members) > lookahead:
            return members
        member_groups = self.group[members]
        parent_groups = self.group[self.previous[members]]
        may_split = (member_groups != parent_groups) & (self.size[parent_groups] > 1)
        max_deferred_group = (
            (np.minimum(member_groups, parent_groups) + 1) * may_split
        ).max() - 1
        if low:
            max_deferred_group = max(
                max_deferred_group, self.group[self.order[low - 1]]
            )
        return members[member_groups.searchsorted(max_deferred_group, "right") :]

    def _append_to_parents(self, members: np.ndarray, min_group: int) -> None:
        """Unlink the members of all groups from ``min_group`` up and append their prefixes to their parents.

        A chain of adjacent members shares one parent, its previous smaller suffix. Only the run of equal prefixes at
        the head of the chain can move that parent: if anything follows the run, the head is in a singleton group, so
        the parent will be too.
        """
        prefix_keys = self.group[members]
        parents = self.previous[members]
        ends = self.next[members]
        parent_groups = self.group[parents]
        if parent_groups.max() >= min_group:
            (run_starts,) = (parent_groups != prefix_keys).nonzero()
            run_stops = np.append(run_starts[1:], len(members))
            last_in_run = (run_stops - 1).repeat(run_stops - run_starts)
            repeats = last_in_run - np.arange(len(members))
            self.next[members], self.repeats[members] = ends[last_in_run], repeats
            (chain_heads,) = (parent_groups < min_group).nonzero()
            # A run is no longer than its group, so adding its length orders runs by group and then by length.
            prefix_keys = prefix_keys[chain_heads] + repeats[chain_heads]
            parents = parents[chain_heads]
            ends = ends[np.append(chain_heads[1:], len(members)) - 1]
        self.next[parents] = ends
        self.previous[ends] = parents
        first_valid = int(parents[0] < 0)
        self._promote(parents[first_valid:], prefix_keys[first_valid:])

    def _promote(self, parents: np.ndarray, prefix_keys: np.ndarray) -> None:
        """Move the parents to the top of their groups, creating one new group per distinct appended prefix."""
        keys = self.group[parents] * self.length + prefix_keys
        sort_order = keys.argsort()
        parents = parents[sort_order]
        old_groups = self.group[parents]
        run_starts, counts = runs(old_groups)
        split_groups = old_groups[run_starts]
        self.size[split_groups] -= counts
        group_ends = split_groups + self.size[split_groups]
        new_slots = (group_ends - run_starts).repeat(counts) + np.arange(len(parents))

        old_slots = self.slot[parents]
        occupants = self.order[new_slots]
        self.slot[parents] = -1
        free_slots = old_slots.compress(old_slots < group_ends.repeat(counts))
        displaced = occupants.compress(self.slot[occupants] >= 0)
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[new_slots], self.slot[parents] = parents, new_slots

        run_starts, counts = runs(keys[sort_order])
        self.size[new_slots[run_starts]] = counts
        self.group[parents] = new_slots[run_starts].repeat(counts)

    def emit(self) -> np.ndarray:
        """Sort the members of each group, in ascending group order, and return the suffix array."""
        order, rank = self.order, self.group
        member_groups = rank[order]
        successors = self.next[order]
        has_ties = np.append(self.size > 1, False)
        dependencies = rank[successors]
        dependencies = np.maximum.accumulate(
            np.where(has_ties[member_groups] & has_ties[dependencies], dependencies, -1)
        )
        keys = (member_groups + self.repeats[order]) * (self.length + 1)
        low = 0
        while low < self.length:
            first_blocked = dependencies.searchsorted(low)
            high = (
                member_groups[first_blocked]
                if first_blocked < self.length
                else self.length
            )
            order[low:high] = order[low:high][
                (keys[low:high] + rank[successors[low:high]]).argsort()
            ]
            rank[order[low:high]] = np.arange(low, high)
            low = high
        return order
