"""T-occurrence search among a few sets held in memory: which of them overlap enough."""

from __future__ import annotations

import numpy as np


def links(sets: list[np.ndarray], num: int, den: int) -> list[tuple[int, int]]:
    """Pairs (i, j) of similar sets that connect all sets which similar pairs connect.

    Two sets are similar when ``den`` times their intersection is at least ``num`` times their
    union. Each set in turn, the smallest first, looks for smaller similar ones by DivideSkip: a
    similar set is in at least T of the lists of sets that hold its elements. The longest T - 1 lists
    are set aside, so it is in one of the short lists; these are merged. What they give is then
    searched for in the long lists, one binary search each. Pairs within a connected group
    are not looked at again, so a group of thousands of near copies needs few comparisons.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    m, bounds = len(sets), np.concatenate([[0], np.cumsum(sizes)])
    element = np.concatenate([sets[i] for i in order]) if m else np.zeros(0, np.uint64)
    by_element = np.argsort(element, kind="stable")
    holder = np.repeat(np.arange(m), sizes)[by_element]
    new = np.concatenate([[True], element[by_element][1:] != element[by_element][:-1]])[: len(element)]
    which = np.empty(len(element), np.int64)
    which[by_element] = np.cumsum(new) - 1
    starts = np.append(np.flatnonzero(new), len(element))
    lengths = np.diff(starts)
    entries = (np.cumsum(new) - 1) * m + holder  # sorted by list, then holder

    group = np.arange(m)
    found = []
    for i in range(m):
        lists = which[bounds[i] : bounds[i + 1]]
        size = len(lists)
        least = np.searchsorted(sizes, -(-num * size // den))
        if least >= i or not size:
            continue
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        short, long = np.split(lists, [size - -(-num * size // den) + 1])
        short = short[lengths[short] > 1]
        if not len(short):
            continue
        near, held = np.unique(np.concatenate([holder[starts[k] : starts[k + 1]] for k in short]), return_counts=True)
        inside = (near >= least) & (near < i)
        near, held = near[inside], held[inside]
        best = np.argsort(-held, kind="stable")
        near, held = near[best], held[best]
        while len(near):
            some, near = near[:32], near[32:]
            wanted = (long[:, None] * m + some).ravel()
            at = np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)
            both = held[:32] + (entries[at] == wanted).reshape(len(long), len(some)).sum(0)
            held = held[32:]
            for j in some[den * both >= num * (size + sizes[some] - both)]:
                if group[j] != group[i]:
                    found.append((order[i], order[j]))
                    group[group == group[j]] = group[i]
            apart = group[near] != group[i]
            near, held = near[apart], held[apart]
    return found
