"""Suffixes that begin like one of another document: by suffix trees, or by a sorted suffix array.

Both take suffixes as places in an array, each with its document's id, and only look at a fixed
number of leading tokens. All work is done for many suffixes at a time.
"""

from __future__ import annotations

import numpy as np


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before; the first always does."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _sizes(firsts: np.ndarray, total: int) -> np.ndarray:
    return np.diff(np.append(firsts, total))


def _branch(group: np.ndarray, key: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Sort the members of each group by key, in place, and return the number of each one's new, finer group.

    Members stand group by group. A group whose keys are all the same is not sorted.
    """
    first = np.flatnonzero(changes(group))
    size = _sizes(first, len(group))
    mixed = np.flatnonzero(np.repeat(np.logical_or.reduceat(key != np.repeat(key[first], size), first), size))
    order = mixed[np.lexsort((key[mixed], group[mixed])) if len(first) > 1 else np.argsort(key[mixed])]
    key[mixed], members[mixed] = key[order], members[order]
    return np.cumsum(changes(group, key))


def _least(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id of each member's group, and whether the group has others."""
    first = np.flatnonzero(changes(group))
    size = _sizes(first, len(group))
    least = np.minimum.reduceat(ids, first)
    return np.repeat(least, size), np.repeat(np.maximum.reduceat(ids, first) > least, size)


def repeats_in_trees(tokens: np.ndarray, starts: np.ndarray, ids: np.ndarray, depth: int, most: int = 1_000_000) -> np.ndarray:
    """Which suffixes have their first ``depth`` tokens in common with a suffix of a smaller id.

    Trees grow from the root: each node's suffixes branch by their next token, and a node with suffixes of one
    document only is a leaf. While more than ``most`` suffixes are left, they are split by the prefixes reached so
    far, and each part grows on its own. Nodes at ``depth`` are the repeats.
    """
    found = np.zeros(len(starts), bool)
    waiting = [(np.arange(len(starts)), np.zeros(len(starts), np.int64), 0)]
    while waiting:
        members, node, length = waiting.pop()
        while length < depth and len(members):
            node = _branch(node, tokens[starts[members] + length], members)
            length += 1
            _, inner = _least(node, ids[members])
            members, node = members[inner], node[inner]
            if len(members) > most:
                first = np.flatnonzero(changes(node))
                cuts = np.append(first[changes(first // most)], len(node))
                waiting += [(members[a:b].copy(), node[a:b], length) for a, b in zip(cuts[:-1], cuts[1:])]
                break
        else:
            if len(members):
                found[members] = ids[members] > _least(node, ids[members])[0]
    return found


def eights(data: np.ndarray) -> np.ndarray:
    """For each place the eight bytes from there on, as one number that sorts like them. Zeros follow the end."""
    return np.ndarray(len(data), ">u8", np.append(data, np.zeros(7, np.uint8)), strides=(1,))


def repeats_in_array(data: np.ndarray, starts: np.ndarray, ids: np.ndarray, length: int, most: int = 1_000_000) -> np.ndarray:
    """Which suffixes have their first ``length`` bytes in common with a suffix of a smaller id.

    Splitters from a sample cut the suffixes into ranges of about ``most`` by their leading bytes; suffixes with the
    same ones are never parted. Each range is sorted by multikey quicksort with eight bytes as a key: those that
    are equal so far are sorted by their next key, all others are in place. Neighbours that stay equal are repeats.
    """
    found = np.zeros(len(starts), bool)
    if not len(starts):
        return found
    keys = eights(data)
    key = lambda members, at: keys[starts[members] + at].astype(np.uint64) >> np.uint64(max(0, 8 * (at + 8 - length)))
    ranges = -(-len(starts) // most)
    lead = key(slice(None), 0)
    sample = np.sort(lead[::max(1, len(lead) // (100 * ranges))])
    part = np.searchsorted(sample[np.arange(1, ranges) * len(sample) // ranges], lead, "right").astype(np.int32)
    del lead
    for number in range(ranges):
        members = np.flatnonzero(part == number)
        group = np.zeros(len(members), np.int64)
        for at in range(0, length, 8):
            if not len(members):
                break
            group = _branch(group, key(members, at), members)
            new = changes(group)
            equal = ~(new & np.append(new[1:], True))
            members, group = members[equal], group[equal]
        if len(members):
            found[members] = ids[members] > _least(group, ids[members])[0]
    return found
