"""Words of UTF-8 texts as numpy hashes, in blocks of bounded size.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, which is exactly how ``bytes.split`` cuts a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd

BLOCK_WORDS = 50_000


def word_blocks(texts, block_words: int = BLOCK_WORDS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, hashes, lengths)`` for runs of texts (bytes or None).

    ``hashes`` holds 64-bit hashes of the words of ``texts[first:last]`` one after
    another and ``lengths`` the number of words of each. A block ends once it has
    ``block_words`` words, so only a single longer text makes it larger.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        words = text.split() if text else []
        held.append(words)
        size += len(words)
        if size >= block_words:
            yield first, i + 1, *_hashed(held, size)
            first, held, size = i + 1, [], 0
    if held:
        yield first, first + len(held), *_hashed(held, size)


def _hashed(held: list[list[bytes]], size: int) -> tuple[np.ndarray, np.ndarray]:
    flat = np.empty(size, dtype=object)
    flat[:] = list(chain.from_iterable(held))
    hashes = pd.util.hash_array(flat, categorize=False) if size else np.zeros(0, np.uint64)
    return hashes, np.fromiter(map(len, held), np.int64, len(held))


def rolling(hashes: np.ndarray, width: int, factor: int) -> np.ndarray:
    """Polynomial hash of every ``width`` consecutive values, modulo 2**64."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    factor = np.uint64(factor)
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= factor
        out += hashes[k : k + n]
    return out ^ (out >> np.uint64(29))
