"""Words and word shingles of many texts at once, as numpy arrays.

Texts arrive as Arrow arrays. They are handled in slices of bounded size, so
that memory does not follow the length of a batch. NULL counts as empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_CHARS = 4_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def slices(texts: pa.Array, most: int = SLICE_CHARS) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of about ``most`` bytes, one text at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + most, side="right")))
        yield pc.fill_null(texts.slice(start, end - start), "")
        start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each white-space separated word, and each text's word count."""
    split = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts) if lower else texts))
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    words = split.flatten().dictionary_encode()
    known = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    hashes = known[words.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
    empty = pc.equal(pc.utf8_trim_whitespace(texts), "").to_numpy(zero_copy_only=False)
    if empty.any():  # the split of an empty text is one empty word
        hashes = hashes[np.repeat(~empty, counts)]
        counts = np.where(empty, 0, counts)
    return hashes, counts


def shingles(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text each belongs to.

    A text with fewer words is one shingle; a text without words has none.
    """
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), runs)
    first = np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(counts) else counts
    ends = np.concatenate([[0], np.cumsum(runs)[:-1]]) if len(runs) else runs
    at = np.arange(len(owner)) - ends[owner] + first[owner]
    last = (first + counts)[owner]
    total = np.zeros(len(owner), np.uint64)
    for j in range(size):
        inside = at + j < last
        total = total * MIX + np.where(inside, hashes[np.minimum(at + j, len(hashes) - 1)], 0).astype(np.uint64)
    return mix(total), owner
