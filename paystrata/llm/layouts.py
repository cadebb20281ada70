"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram of lengths.

Sequences with the same item lengths are represented as one layout with a count, so time and memory depend on
sequence capacity rather than on the number of documents.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-7


class Layout(NamedTuple):
    """A packing pattern shared by ``count`` sequences. ``content`` holds its (item length, number of items) pairs."""

    count: int
    content: tuple[tuple[int, int], ...]


def _group_by_length(
    large_items: Mapping[int, int], n_groups: int
) -> dict[int, Counter]:
    """Split the items, longest first, into equal-sized groups keyed by their maximum length."""
    items_per_group = -(-sum(large_items.values()) // n_groups)
    groups, free_slots = defaultdict(Counter), 0
    for length, count in sorted(large_items.items(), reverse=True):
        while count:
            if not free_slots:
                max_length, free_slots = length, items_per_group
            n_assigned = min(count, free_slots)
            groups[max_length][length] += n_assigned
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def _solve_cutting_stock(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[int, Counter]]:
    """Solve the cutting-stock LP for patterns of up to three items. Return (count, pattern) pairs, counts rounded down.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961): the pattern with the highest value
    at the current dual prices enters the basis, until no pattern's value exceeds the cost of one sequence.
    """
    sizes = np.array([0, *sorted(demand)])
    first, second = np.nonzero(np.triu(sizes[:, None] + sizes <= capacity))
    largest_third = (
        np.searchsorted(sizes, capacity - sizes[first] - sizes[second], side="right")
        - 1
    )
    basis = [Counter({size: 1}) for size in sorted(demand)]
    basis_inverse = np.eye(len(basis))
    # Perturb the demands slightly to prevent the simplex method from cycling.
    solution = np.array(
        [demand[size] for size in sorted(demand)]
    ) + np.random.default_rng(0).uniform(0, 1e-3, len(basis))
    while True:
        dual_prices = np.concatenate([[0.0], basis_inverse.sum(axis=0)])
        pattern_values = (
            dual_prices[first]
            + dual_prices[second]
            + np.maximum.accumulate(dual_prices)[largest_third]
        )
        best_pair = pattern_values.argmax()
        if pattern_values[best_pair] <= 1 + TOLERANCE:
            return [
                (int(count + 0.01), pattern)
                for count, pattern in zip(solution, basis, strict=True)
            ]
        entering = [
            first[best_pair],
            second[best_pair],
            dual_prices[: largest_third[best_pair] + 1].argmax(),
        ]
        direction = basis_inverse[:, [idx - 1 for idx in entering if idx]].sum(axis=1)
        candidate_rows = np.flatnonzero(direction > TOLERANCE)
        leaving = candidate_rows[
            (solution[candidate_rows] / direction[candidate_rows]).argmin()
        ]
        step = solution[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        solution -= direction * step
        basis_inverse -= np.outer(direction, pivot_row)
        solution[leaving], basis_inverse[leaving] = step, pivot_row
        basis[leaving] = Counter(int(sizes[idx]) for idx in entering if idx)


def _assign_actual_lengths(
    patterns: list[tuple[int, Counter]], groups: dict[int, Counter]
) -> list[Layout]:
    """Replace each rounded size with an actual length from its group. Mutates ``groups``, leaving the unassigned items."""
    layouts = []
    for count, pattern in patterns:
        partial_layouts = [Layout(count, ())]
        for size in pattern.elements():
            partial_layouts = [
                extended
                for layout in partial_layouts
                for extended in _add_piece_from_group(layout, groups[size])
            ]
        layouts += [layout for layout in partial_layouts if layout.content]
    return layouts


def _add_piece_from_group(layout: Layout, group: Counter) -> list[Layout]:
    extended, n_remaining = [], layout.count
    for length, n_available in group.items():
        n_assigned = min(n_remaining, n_available)
        extended.append(Layout(n_assigned, (*layout.content, (length, 1))))
        group[length], n_remaining = n_available - n_assigned, n_remaining - n_assigned
    return [
        candidate
        for candidate in (*extended, Layout(n_remaining, layout.content))
        if candidate.count
    ]


def _pack_best_fit(
    layouts: list[Layout], item_counts: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack by best-fit decreasing: each item, longest first, goes into the fullest sequence it fits, or a new one."""
    by_free_space = [[] for _ in range(capacity + 1)]
    for layout in (*layouts, Layout(sum(item_counts.values()), ())):
        by_free_space[
            capacity - sum(length * n_items for length, n_items in layout.content)
        ].append(layout)
    for length, count in sorted(item_counts.items(), reverse=True):
        free_space = length
        while count:
            while not by_free_space[free_space]:
                free_space += 1
            layout, n_items = by_free_space[free_space].pop(), min(
                free_space // length, count
            )
            n_sequences = min(layout.count, count // n_items)
            by_free_space[free_space - length * n_items].append(
                Layout(n_sequences, (*layout.content, (length, n_items)))
            )
            if n_sequences < layout.count:
                by_free_space[free_space].append(
                    Layout(layout.count - n_sequences, layout.content)
                )
            count -= n_sequences * n_items
    return [layout for bucket in by_free_space[:capacity] for layout in bucket]


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, n_groups: int
) -> list[Layout]:
    """Pack items into a small number of sequences, given a histogram of item lengths from 1 to ``capacity``.

    Items longer than a quarter of the capacity are large. Their lengths are rounded up within ``n_groups`` equal-sized
    groups, and the reduced problem is solved near-optimally. Actual lengths then replace the rounded ones, and small
    items fill the remaining space by best fit. Items that fill a whole sequence bypass the solver.
    """
    large_items = {
        length: count
        for length, count in histogram.items()
        if capacity < 4 * length < 4 * capacity
    }
    groups = _group_by_length(large_items, n_groups)
    demand = {size: lengths.total() for size, lengths in groups.items()}
    layouts = _assign_actual_lengths(_solve_cutting_stock(demand, capacity), groups)
    return _pack_best_fit(
        layouts,
        sum(groups.values(), Counter(histogram) - Counter(large_items)),
        capacity,
    )
