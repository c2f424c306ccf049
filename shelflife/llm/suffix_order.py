"""Suffix arrays by linear grouping.

A suffix begins with a longest Lyndon word, and suffixes with the same one form a group. Groups
start as the suffixes with the same first symbol and are taken from the highest down. Every suffix
of a group points to the nearest one before it that is in a lower group. The more suffixes of the group
point to a suffix, the higher it goes among the rest of its own group, which is how its Lyndon word grows
by that of the group. When all groups are final, one pass from the lowest suffix up puts each
suffix at the next place of its group. Nothing is renamed, and there is no recursion.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def _first_groups(symbols: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """Suffixes by their first symbol, the place of each, and where its group starts."""
    order = np.argsort(symbols, kind="stable")
    new = np.diff(symbols[order], prepend=-1) != 0
    place, start = np.empty_like(order), np.empty_like(order)
    place[order] = np.arange(len(order))
    start[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order.tolist(), place.tolist(), start.tolist()


def _final_groups(order: list[int], place: list[int], start: list[int]) -> list[int]:
    """Refine ``start`` to groups with the same Lyndon word; returns for each suffix the nearest one before it in a lower group."""
    before = [-1] * len(order)
    size = [0] * len(order)
    for group in start:
        size[group] += 1
    end = len(order)
    while end > 0:
        group = start[order[end - 1]]
        if end - group == 1:
            # Most groups: the one suffix lifts at most one other out of its group.
            suffix = order[group]
            p = suffix - 1
            while p >= 0 and start[p] >= group:
                p = before[p]
            before[suffix] = p
            end = group
            if p >= 0 and size[old := start[p]] > 1:
                size[old] -= 1
                last, here = old + size[old], place[p]
                other = order[last]
                order[here], order[last] = other, p
                place[other], place[p], start[p], size[last] = here, last, last, 1
            continue
        pointed: dict[int, int] = defaultdict(int)
        for suffix in sorted(order[group:end]):
            p = suffix - 1
            while p >= 0 and start[p] >= group:
                p = before[p]
            before[suffix] = p
            if p >= 0:
                pointed[p] += 1
        by_count: dict[int, list[int]] = defaultdict(list)
        for p, n in pointed.items():
            by_count[n].append(p)
        for n in sorted(by_count, reverse=True):
            moved: dict[int, int] = defaultdict(int)
            for p in by_count[n]:
                old = start[p]
                moved[old] += 1
                last = old + size[old] - moved[old]
                here, other = place[p], order[last]
                order[here], order[last] = other, p
                place[other], place[p] = here, last
            for old, m in moved.items():
                if m < size[old]:
                    size[old] -= m
                    size[old + size[old]] = m
                    for k in range(old + size[old], old + size[old] + m):
                        start[order[k]] = old + size[old]
        end = group
    return before


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``symbols`` in their order. The last symbol must be the only lowest one."""
    order, place, start = _first_groups(symbols)
    before = _final_groups(order, place, start)
    free = [*range(len(order))]
    placed = [False] * len(order)
    order = [-1] * len(order)
    order[0] = len(order) - 1
    placed[-1] = True
    for k in range(len(order)):
        suffix = order[k] - 1
        while suffix >= 0 and not placed[suffix]:
            group = start[suffix]
            order[free[group]] = suffix
            free[group] += 1
            placed[suffix] = True
            suffix = before[suffix]
    return np.array(order, np.int64)
