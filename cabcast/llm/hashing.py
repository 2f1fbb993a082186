"""XXH64 of many short byte strings at once, in numpy."""

from __future__ import annotations

import numpy as np
import xxhash

SEED = 42
#: The five primes of the XXH64 specification.
P1, P2, P3, P4, P5 = (
    np.uint64(p)
    for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
)


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(buffer: bytes, starts: np.ndarray, sizes: np.ndarray, seed: int = SEED) -> np.ndarray:
    """Hash of ``buffer[start : start + size]`` for each start and size.

    Strings of under 32 bytes are hashed together, step by step; for longer ones,
    which the specification treats in another way, the library is called.
    ``buffer`` must go on for eight bytes after the last string; they don't count.
    """
    words = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))  # the 8 bytes from each offset on
    hashes = sizes.astype(np.uint64) + (P5 + np.uint64(seed))
    at, left = starts.copy(), np.where(sizes < 32, sizes, 0)

    def step(width: int) -> tuple[np.ndarray, np.ndarray]:
        """The strings with ``width`` bytes left, and these bytes as numbers."""
        rows = np.flatnonzero(left >= width)
        taken = words[at[rows]] & np.uint64((1 << 8 * width) - 1)
        at[rows] += width
        left[rows] -= width
        return rows, taken

    for _ in range(3):
        rows, taken = step(8)
        hashes[rows] = _rotated(hashes[rows] ^ (_rotated(taken * P2, 31) * P1), 27) * P1 + P4
    rows, taken = step(4)
    hashes[rows] = _rotated(hashes[rows] ^ (taken * P1), 23) * P2 + P3
    for _ in range(3):
        rows, taken = step(1)
        hashes[rows] = _rotated(hashes[rows] ^ (taken * P5), 11) * P1
    hashes = (hashes ^ (hashes >> np.uint64(33))) * P2
    hashes = (hashes ^ (hashes >> np.uint64(29))) * P3
    hashes ^= hashes >> np.uint64(32)
    long = np.flatnonzero(sizes >= 32)
    spans = zip(starts[long].tolist(), sizes[long].tolist(), strict=True)
    hashes[long] = [xxhash.xxh64_intdigest(buffer[a : a + n], seed) for a, n in spans]
    return hashes
