"""Minimal perfect hashes of 64-bit keys, in shards that are built apart and looked up together.

Each level marks, in an array of twice as many bits as there are keys left, the places that exactly
one of them falls on; the others go on to the next level. A key's number is the count of marks before
its own, so n keys get the numbers 0 to n-1 at about four bits a key.
"""

from __future__ import annotations

import numpy as np

LEVEL_BITS = 2.0  # bits for each key left
LEVELS = 64


def scramble(keys: np.ndarray, level: int) -> np.ndarray:
    """Well-mixed unsigned 64-bit hashes, others for each level."""
    x = keys.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each level and all levels' marks (unsigned 64-bit words) for distinct ``keys``."""
    sizes, marks = [], []
    while keys.size:
        if len(sizes) == LEVELS:
            raise ValueError("keys of a perfect hash must be distinct")
        words = int(np.ceil(keys.size * LEVEL_BITS / 64))
        at = (scramble(keys, len(sizes)) % np.uint64(words * 64)).astype(np.int64)
        alone = np.bincount(at, minlength=words * 64) == 1
        sizes.append(words)
        marks.append(np.packbits(alone, bitorder="little").view("<u8"))
        keys = keys[~alone[at]]
    return np.array(sizes, np.int64), np.concatenate(marks) if marks else np.empty(0, np.uint64)


class Numbering:
    """The hashes of many shards as one: shard by shard, keys are numbered from 0."""

    def __init__(self, shards: list[tuple[np.ndarray, np.ndarray]]):
        self.words = np.concatenate([marks for _, marks in shards]) if shards else np.empty(0, np.uint64)
        depth = max((len(sizes) for sizes, _ in shards), default=0)
        self.sizes = np.zeros((depth, len(shards)), np.int64)
        for i, (sizes, _) in enumerate(shards):
            self.sizes[:len(sizes), i] = sizes
        # Levels lie one behind the other within a shard, shards one behind the other.
        flat = np.cumsum(self.sizes.T.ravel()) - self.sizes.T.ravel()
        self.starts = flat.reshape(len(shards), depth).T if shards else self.sizes
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    def find(self, keys: np.ndarray, shard: np.ndarray) -> np.ndarray:
        """The number of each key. A key that the hash wasn't built for gets any number, or -1."""
        out = np.full(keys.size, -1, np.int64)
        left = np.arange(keys.size)
        for level in range(len(self.sizes)):
            size = self.sizes[level][shard[left]]
            left, size = left[size > 0], size[size > 0]
            if not left.size:
                break
            bit = (scramble(keys[left], level) % (size * 64).astype(np.uint64)).astype(np.int64)
            word = self.starts[level][shard[left]] + (bit >> 6)
            mask = np.uint64(1) << (bit & 63).astype(np.uint64)
            hit = (self.words[word] & mask) != 0
            below = np.bitwise_count(self.words[word] & (mask - np.uint64(1))).astype(np.int64)
            out[left[hit]] = (self.before[word] + below)[hit]
            left = left[~hit]
        return out
