"""Weighted min-hash signatures by dart throwing.

Each element x of weight w owns the region (0, w] x time. Darts fall on it as a
Poisson process whose times and places come from hashes of x alone, so two sets
see the same darts wherever their regions overlap. Every dart belongs to one of
the signature's coordinates; the earliest dart on a coordinate is its value.
Two sets agree on a coordinate with a probability equal to their weighted
Jaccard similarity. Work is one hash for each element plus a few for each
dart, not one for each element and coordinate.
"""

from __future__ import annotations

import numpy as np

from lendwise.llm.text import mix

_STEP = np.uint64(0xD1342543DE82EF95)
_UNIT = np.float64(2.0**-53)


def _uniform(x: np.ndarray) -> np.ndarray:
    """Hashed values as numbers in (0, 1]."""
    return ((x >> np.uint64(11)) + np.uint64(1)).astype(np.float64) * _UNIT


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray | None, sets: int, size: int) -> np.ndarray:
    """One row of ``size`` 64-bit values for each of ``sets`` weighted sets.

    ``owner`` (ascending) names the set of each element; an element appears
    once in a set. ``weight`` is positive, or None for weights of 1. A set
    without elements gets zeros.
    """
    result = np.zeros((sets, size), np.uint64)
    if not len(element):
        return result
    mass = np.bincount(owner, weight, sets)
    seen = mass > 0
    # So many darts for each set leave a coordinate empty in one set of twenty.
    until = np.zeros(sets)
    until[seen] = size * (np.log(size) + 3) / mass[seen]
    if weight is not None:
        # One cell for each started unit of weight; darts beyond it miss.
        cells = np.ceil(weight).astype(np.int64)
        unit = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
        owner, element = np.repeat(owner, cells), np.repeat(element, cells) + unit.astype(np.uint64) * _STEP
        room = np.repeat(weight, cells) - unit
    else:
        room = None
    seed = mix(element)
    while len(owner):
        earliest = np.full(sets * size, np.inf)
        darts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        who, at, space, clock, thrown = owner, seed, room, np.zeros(len(owner)), 0
        while len(who):
            # Few elements of large sets get a fourth dart; the rest belong to
            # small sets and need many, so throw those a handful at a time.
            many = 1 if thrown < 3 else 16
            steps = np.arange(thrown + 1, thrown + many + 1, dtype=np.uint64) * _STEP
            thrown += many
            throw = mix(at[:, None] + steps)
            clocks = clock[:, None] - np.cumsum(np.log(_uniform(throw)), axis=1)
            row, column = np.nonzero(clocks <= until[who][:, None])
            dart, when = mix(throw[row, column] ^ _STEP), clocks[row, column]
            slot = who[row] * size + (dart % np.uint64(size)).astype(np.int64)
            if space is not None:
                hit = _uniform(mix(dart)) <= space[row]
                slot, when, dart = slot[hit], when[hit], dart[hit]
            darts.append((slot, when, dart))
            more = clocks[:, -1] <= until[who]
            who, at, clock = who[more], at[more], clocks[more, -1]
            space = None if space is None else space[more]
        for slot, clock, _ in darts:
            np.minimum.at(earliest, slot, clock)
        flat = result.reshape(-1)
        for slot, clock, dart in darts:
            first = clock == earliest[slot]
            flat[slot[first]] = dart[first]
        # Sets with an empty coordinate throw again, for twice as long.
        again = seen & np.isinf(earliest.reshape(sets, size)).any(axis=1)
        seen = again
        until *= 2
        keep = again[owner]
        owner, seed, room = owner[keep], seed[keep], None if room is None else room[keep]
    return result
