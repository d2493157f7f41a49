"""A minimal perfect hash: n distinct keys to 0 .. n-1 in constant time, without storing the keys.

Each level is a field of bits.  A key alone at its bit keeps it; keys that meet go on to the next
level.  A key's number is the count of bits set before its own.  A stored fingerprint per number
tells keys that were never put in.
"""

from __future__ import annotations

import numpy as np

_ROOM = 2  # bits per key and level


def mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """64-bit hashes of 64-bit keys."""
    with np.errstate(over="ignore"):
        x = keys + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def build(keys: np.ndarray) -> dict[str, np.ndarray]:
    """The index of distinct uint64 ``keys``, as named arrays."""
    left, sizes, fields = keys, [], []
    while len(left):
        size = 64 * (_ROOM * len(left) // 64 + 1)
        at = mixed(left, len(sizes)) % np.uint64(size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        fields.append(np.packbits(alone, bitorder="little").view("<u8"))
        sizes.append(size)
        left = left[~alone[at.astype(np.int64)]]
    bits = np.concatenate(fields) if fields else np.zeros(0, "<u8")
    index = {"sizes": np.array(sizes, "<i8"), "bits": bits,
             "before": np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype="<i8")])}
    prints = np.zeros(len(keys), "<u4")
    prints[_numbers(index, keys)] = _fingerprints(keys)
    return index | {"prints": prints}


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 1 << 20) >> np.uint64(32)).astype("<u4")


def _numbers(index: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    out = np.full(len(keys), -1, np.int64)
    left, base = np.arange(len(keys)), 0
    for level, size in enumerate(index["sizes"].tolist()):
        at = mixed(keys[left], level) % np.uint64(size)
        word, bit = base + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        field = index["bits"][word]
        here = (field >> bit) & np.uint64(1) == 1
        below = np.bitwise_count(field & ((np.uint64(1) << bit) - np.uint64(1)))
        out[left[here]] = (index["before"][word] + below)[here]
        left, base = left[~here], base + size // 64
    return out


def find(index: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The number of every key, -1 for keys that are not in the index (wrong once in 2^32)."""
    numbers = _numbers(index, keys)
    held = numbers >= 0
    held[held] = index["prints"][numbers[held]] == _fingerprints(keys[held])
    return np.where(held, numbers, -1)
