"""Sets of word shingles, hashed for a whole block of texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Words in a shingle.
WORDS = 5
#: Bytes of text hashed at a time; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
#: An odd base for polynomial hashes, and its inverse, modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype("uint64")


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number scrambled by a reversible function, so that its order looks random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    values = np.full(n, base, "uint64")
    values[:1] = 1
    return np.multiply.accumulate(values)


PLACE = mixed(np.arange(1, WORDS + 2, dtype="uint64")) | np.uint64(1)


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are split at ASCII white space and A-Z is lower-cased. A text of fewer
    words than a shingle has them all as one; a text without words has none.
    """
    block: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode() + b"\n"
        if block and size + len(data) > BLOCK_BYTES:
            yield from _hash_block(block)
            block, size = [], 0
        block.append(data)
        size += len(data)
    if block:
        yield from _hash_block(block)


def _hash_block(block: list[bytes]) -> Iterator[np.ndarray]:
    data = np.frombuffer(b"".join(block), "uint8")
    edges = np.diff((~IS_SPACE[data]).astype("int8"), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.zeros(len(data) + 1, "uint64")
    np.cumsum((LOWER[data] + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    words = mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])
    padded = np.append(words, np.zeros(WORDS, "uint64"))
    hashes = mixed(sum(padded[k : k + len(words)] * PLACE[k] for k in range(WORDS)))
    first = np.searchsorted(starts, np.cumsum([0, *map(len, block)]))
    for a, b in zip(first, first[1:]):
        if b - a >= WORDS:
            yield np.unique(hashes[a : b - WORDS + 1])
        elif b > a:
            yield mixed((words[a:b] * PLACE[: b - a]).sum(keepdims=True) + PLACE[b - a])
        else:
            yield words[:0]
