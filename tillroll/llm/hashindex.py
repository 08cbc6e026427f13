"""A read-only map from 64-bit hashes to positions, looked up for whole arrays at once."""

from __future__ import annotations

import numpy as np


class HashIndex:
    """Positions of distinct 64-bit hashes, which must be spread evenly.

    Keys are kept sorted and cut into shards by their leading bits, so a lookup joins each
    hash with the one or two keys of its shard instead of searching them all.
    """

    def __init__(self, keys: np.ndarray):
        keys = np.asarray(keys).astype(np.uint64, copy=False)
        self.order = np.argsort(keys, kind="stable").astype(np.int32)
        bits = max(1, int(len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        ordered = keys[self.order]
        self.first = np.searchsorted(ordered >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)
        self.longest = int(np.diff(self.first).max(initial=0))
        self.keys = np.concatenate([ordered, np.zeros(self.longest + 1, np.uint64)])
        self.n = len(keys)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The position of each hash among the keys given at the start, or -1."""
        at = self.first[(hashes >> self.shift).astype(np.int64)].astype(np.int64)
        open_ = np.arange(len(hashes))
        for _ in range(self.longest):
            behind = self.keys[at[open_]] < hashes[open_]
            open_ = open_[behind & (at[open_] < self.n)]
            if not len(open_):
                break
            at[open_] += 1
        found = np.full(len(hashes), -1, np.int64)
        hit = np.flatnonzero((at < self.n) & (self.keys[np.minimum(at, self.n)] == hashes))
        found[hit] = self.order[at[hit]]
        return found
