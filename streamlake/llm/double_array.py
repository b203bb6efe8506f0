"""A double-array trie over bytes that numpy walks for many positions at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trie(NamedTuple):
    """``base[state] + code[byte]`` is the next state if ``owner`` of it is ``state``; ``key`` is what ends there.

    State 0 is the root. ``key`` is -1 where no key ends.
    """

    code: np.ndarray
    base: np.ndarray
    owner: np.ndarray
    key: np.ndarray

    def step(self, states: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The states after one more byte each; -1 where no key goes on with it."""
        after = self.base[states] + self.code[values]
        return np.where(self.owner[after] == states, after, -1)


def _nodes(keys: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent, last byte and key of every node but the root, level by level."""
    order = np.lexsort(keys.T[::-1])
    own, at, count = order[lengths[order] > 0], np.zeros(len(keys), np.int32), 1
    parents, values, ends = [], [], []
    for depth in range(keys.shape[1]):
        value, parent = keys[own, depth], at[own]
        new = np.ones(len(own), bool)
        new[1:] = (value[1:] != value[:-1]) | (parent[1:] != parent[:-1])
        node = np.cumsum(new, dtype=np.int32) - 1
        parents.append(parent[new])
        values.append(value[new])
        ended = lengths[own] == depth + 1
        key = np.full(int(new.sum()), -1, np.int32)
        key[node[ended]] = own[ended]
        ends.append(key)
        at[own] = node + count
        count += len(key)
        own = own[~ended]
    return np.concatenate(parents), np.concatenate(values), np.concatenate(ends)


def build(keys: np.ndarray, lengths: np.ndarray) -> Trie:
    """A trie of distinct keys, one per row of bytes, each as long as ``lengths`` says and followed by zeros.

    The widest nodes come first. Nodes try random places among the cells there are; those that find none
    get new cells, whose gaps narrower nodes then fill.
    """
    parent, value, key = _nodes(keys, lengths)
    nodes = len(parent) + 1
    code = np.zeros(256, np.int32)
    code[np.argsort(-np.bincount(value, minlength=256), kind="stable")] = np.arange(256)
    codes = code[value]
    children = np.bincount(parent, minlength=nodes)
    first = np.searchsorted(parent, np.arange(nodes))
    base = np.zeros(nodes, np.int32)
    # 0: free, -1: in use, otherwise the number of the node that tries for the cell.
    taken = np.zeros(512, np.int32)
    taken[0] = -1
    random = np.random.default_rng(0)
    for width in (128, 32, 16, 8, 4, 2):
        waiting = np.flatnonzero((children >= width) & (base == 0))
        tries = 0
        while len(waiting):
            base[waiting] = random.integers(1, len(taken) - 255, len(waiting))
            tries += 1
            if tries % 8 == 0 or width > 16:
                end = len(taken)
                if width > 8:
                    base[waiting] = end + 256 * np.arange(len(waiting))
                    taken = np.concatenate([taken, np.zeros(256 * (len(waiting) + 1), np.int32)])
                else:
                    taken = np.concatenate([taken, np.zeros(4 * int(children[waiting].sum()) + 512, np.int32)])
            count = children[waiting]
            owner = np.repeat(np.arange(len(waiting)), count)
            child = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[waiting], count)
            cells, marks = base[waiting][owner] + codes[child], owner.astype(np.int32) + 1
            free = taken[cells] == 0
            taken[cells[free]] = marks[free]
            lost = np.zeros(len(waiting), bool)
            lost[owner[~free | (taken[cells] != marks)]] = True
            taken[cells[free & lost[owner]]] = 0
            taken[cells[~lost[owner]]] = -1
            waiting = waiting[lost]
    single = np.flatnonzero(children == 1)
    cells = np.flatnonzero(taken[256:] == 0)[: len(single)] + 256
    cells = np.concatenate([cells, max(len(taken), 256) + np.arange(len(single) - len(cells))])
    base[single] = cells - codes[first[single]]
    places = np.concatenate([[0], base[parent] + codes])
    length = int(max(places.max(), base.max())) + 257
    bases, owners, keys_at = np.zeros(length, np.int32), np.full(length, -1, np.int32), np.full(length, -1, np.int32)
    bases[places] = base
    owners[places[1:]] = places[parent]
    keys_at[places[1:]] = key
    return Trie(code, bases, owners, keys_at)
