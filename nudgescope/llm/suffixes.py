"""Deep-shallow suffix sorting with numpy, for the part of a suffix array that one task builds."""

from __future__ import annotations

import numpy as np

SHALLOW_BYTES = 32


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Numbers the runs of rows that agree in all (sorted) keys."""
    new = np.zeros(len(keys[0]), dtype=bool)
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.cumsum(new)


def _shared(group: np.ndarray) -> np.ndarray:
    """Which rows of a sorted column of group numbers are not alone in their group."""
    alike = group[1:] == group[:-1]
    return np.append(alike, False) | np.append(False, alike)


def sort_suffixes(text: bytes, starts: np.ndarray, classes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorts suffixes of ``text`` by their first ``depth`` bytes, within each class.

    Every start has at least ``depth`` bytes behind it; ``depth`` is a multiple
    of 8.  Returns the order of the starts and, for each start, whether another
    one of its class has the same ``depth`` bytes.

    Multikey quicksort, eight bytes a step, orders the suffixes to a shallow
    depth.  Those that still agree have long common prefixes and go into blind
    tries: each group is laid along its first member, a member's place follows
    from where it branches off and with which byte, and only members that
    branch off alike form a group again.
    """
    padded = np.frombuffer(text + bytes(8), dtype=np.uint8)
    words = np.ndarray((len(padded) - 7,), dtype=">u8", buffer=padded, strides=(1,))
    order = np.argsort(classes, kind="stable")
    group = _groups(classes[order])
    for at in range(0, min(SHALLOW_BYTES, depth), 8):
        key = words[starts[order] + at].astype(np.uint64)
        step = np.lexsort((key, group))
        order, group = order[step], _groups(group[step], key[step])

    repeated = np.zeros(len(starts), dtype=bool)
    places = np.flatnonzero(_shared(group))
    group = group[places]
    while len(places):
        members = order[places]
        leads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        leader = members[leads][np.cumsum(np.append(False, group[1:] != group[:-1]))]
        # Where each member leaves its leader's path, the depth if it does not.
        branch = np.full(len(members), depth)
        byte = np.zeros(len(members), dtype=np.int64)
        above = np.zeros(len(members), dtype=bool)
        along = np.flatnonzero(members != leader)
        for at in range(min(SHALLOW_BYTES, depth), depth, 8):
            if not len(along):
                break
            own, other = (words[starts[x[along]] + at].astype(np.uint64) for x in (members, leader))
            off = own != other
            left, differ = along[off], own[off] ^ other[off]
            same_bytes = sum((differ < np.uint64(1 << (64 - 8 * k))).astype(np.int64) for k in range(1, 8))
            branch[left], above[left] = at + same_bytes, own[off] > other[off]
            byte[left] = padded[starts[members[left]] + branch[left]]
            along = along[~off]
        # Smaller ones come first, the earlier they branch off; larger ones last, the earlier the later.
        side = np.where(branch == depth, 0, np.where(above, depth + 1 - branch, branch - depth - 1))
        step = np.lexsort((byte, side, group))
        order[places] = members[step]
        group, side = _groups(group[step], side[step], byte[step]), side[step]
        again = _shared(group)
        on_path = side == 0
        repeated[order[places[again & on_path]]] = True
        places, group = places[again & ~on_path], group[again & ~on_path]
    return order, repeated
