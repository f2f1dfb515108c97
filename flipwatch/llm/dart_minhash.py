"""Signatures of weighted sets by thrown darts.

Every element owns a strip of the plane of weight by rank, cut into regions that double
in weight.  Darts fall on a region at random places that depend only on the element.  A
set catches the darts below its element's weight, looks no further in rank than it must,
and keeps the earliest dart of each coordinate.  Two sets keep the same dart in a
coordinate with the probability of their weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
THROWN_AT_ONCE = 200_000


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _unit(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)) + np.uint64(1)) * 2.0**-53


def darts(elements: np.ndarray, weights: np.ndarray, limits: np.ndarray):
    """Caught darts with rank up to each element's limit: element position, rank and dart hash."""
    caught, low, high, region = [], 0.0, 1.0, 0
    while (at := np.flatnonzero(weights > low)).size:
        seed = mix(elements[at] + mix(np.array([region], "u8")))
        rank, thrown = np.zeros(at.size), 0
        while at.size:
            n = int(np.clip(THROWN_AT_ONCE // at.size, 1, 256)) if at.size < 2000 else 1
            steps = np.arange(thrown + 1, thrown + n + 1, dtype="u8") * _ODD
            hashes = mix(seed[:, None] + steps)
            ranks = rank[:, None] + np.cumsum(np.log(_unit(hashes)) / (low - high), axis=1)
            height = low + _unit(mix(hashes ^ _ODD)) * (high - low)
            row, column = np.nonzero((ranks <= limits[at][:, None]) & (height < weights[at][:, None]))
            caught.append((at[row], ranks[row, column], hashes[row, column]))
            going = ranks[:, -1] <= limits[at]
            at, seed, rank, thrown = at[going], seed[going], ranks[going, -1], thrown + n
        low, high, region = high, high * 2, region + 1
    return tuple(map(np.concatenate, zip(*caught))) if caught else (np.empty(0, int), np.empty(0), np.empty(0, "u8"))


def signatures(owners: np.ndarray, elements: np.ndarray, weights: np.ndarray, sets: int, size: int) -> np.ndarray:
    """The kept dart of every coordinate, (sets, size); zeros for a set without weight.

    ``owners`` gives the set of each element.  A set with an empty coordinate is thrown
    at again with twice the reach, which leaves its other coordinates as they are.
    """
    out = np.zeros((sets, size), "u8")
    total = np.bincount(owners, weights, sets)
    reach = np.divide(size * (np.log(size) + 3), total, out=np.zeros(sets), where=total > 0)
    open_sets = total > 0
    while open_sets.any():
        use = np.flatnonzero(open_sets[owners] & (weights > 0))
        at, rank, dart = darts(elements[use], weights[use], reach[owners[use]])
        place = owners[use[at]] * size + (mix(dart) % np.uint64(size)).astype(int)
        earliest = np.full(sets * size, np.inf)
        np.minimum.at(earliest, place, rank)
        won = rank == earliest[place]
        out.reshape(-1)[place[won]] = dart[won]
        open_sets &= np.isinf(earliest.reshape(sets, size)).any(axis=1)
        reach *= 2
    return out
