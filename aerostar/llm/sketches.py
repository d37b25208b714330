"""Document fingerprints: all word shingles whose hash lies below one fixed threshold.

The threshold is the same for every document, so the same shingles are kept
wherever they occur. The share of a short document's hashes that a long one
also has then estimates how much of it lies there, however unequal they are,
and the fingerprints of two parts merge into that of the whole.

Half of all shingles are kept. A passage of 10 words leaves no trace in 2 of
100 cases, one of 20 words in 2 of 100,000.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from aerostar.llm.words import shingles, slices, word_hashes

SHINGLE_WORDS = 5
# Hashes have 32 bits.
THRESHOLD = 2**31


def pack(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u4").tobytes()).decode()


def unpack(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), ">u4").astype(np.uint32)


def kept(hashes: np.ndarray) -> np.ndarray:
    """Those of ascending hashes below the threshold. The smallest always stays, so that different texts without any differ."""
    return hashes[:max(int(np.searchsorted(hashes, THRESHOLD)), 1)]


def contained(a: str, b: str) -> float:
    """How much of the document with fewer shingles lies in the other, from 0 to 1.

    Two empty documents are alike; an empty one is unlike any other.
    """
    if a == b:
        return 1.0
    x, y = unpack(a), unpack(b)
    return len(np.intersect1d(x, y, assume_unique=True)) / max(min(len(x), len(y)), 1)


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text as a string. Equal texts have equal ones; NULL counts as empty."""
    @F.arrow_udf("string")
    def sketched(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            hashes, owner = shingles(*word_hashes(part), SHINGLE_WORDS)
            ends = np.searchsorted(owner, np.arange(len(part) + 1))
            hashes = (hashes >> np.uint64(32)).astype(np.uint32)
            out += [pack(kept(np.unique(hashes[a:b]))) for a, b in zip(ends, ends[1:])]
        return pa.array(out, pa.string())

    return sketched(text)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts taken together (without shingles across the seam)."""
    @F.arrow_udf("string")
    def union(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([pack(kept(np.union1d(unpack(x), unpack(y)))) for x, y in zip(left.to_pylist(), right.to_pylist())], pa.string())

    return union(a, b)


def likeness(a: Column, b: Column) -> Column:
    """Estimated containment between the documents of two fingerprints, see ``contained``."""
    @F.arrow_udf("double")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([contained(x, y) for x, y in zip(left.to_pylist(), right.to_pylist())], pa.float64())

    return alike(a, b)
