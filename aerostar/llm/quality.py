"""Text quality from hashed word n-grams.

Single words and word pairs are counted twice over: as written, and as shapes
in which runs of capitals, small letters and digits stand for themselves.
Shapes let the model judge words that it has never seen.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from aerostar.llm import linear
from aerostar.llm.words import mix, shingles

# How strongly the share of an n-gram among all n-grams of a text counts.
SHARE_SCALE = 10.0


def shapes(words: pa.Array) -> pa.Array:
    for pattern, sign in ((r"\p{Lu}{2,}", "AA"), (r"[\p{L}]*\p{Ll}", "a"), (r"[0-9]+", "0")):
        words = pc.replace_substring_regex(words, pattern, sign)
    return words


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed single words, pairs and repeated pairs of each text with their shares."""
    split = pc.utf8_split_whitespace(texts)
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    words = split.flatten().dictionary_encode()
    at, owners = [], []
    index = words.indices.to_numpy()
    for salt, names in enumerate((words.dictionary, shapes(words.dictionary))):
        known = pd.util.hash_array(names.to_numpy(zero_copy_only=False), categorize=False)
        hashes = known[index] if len(index) else np.zeros(0, np.uint64)
        for size in (1, 2):
            found, owner = shingles(hashes, counts, size)
            at.append(found + np.uint64(salt * 2 + size))
            owners.append(owner)
    owner = np.repeat(np.arange(len(counts)), counts)
    same = np.append((index[1:] == index[:-1]) & (owner[1:] == owner[:-1]), False) if len(index) else np.zeros(0, bool)
    at.append(np.full(same.sum(), 7, np.uint64))
    owners.append(owner[same])
    at = (mix(np.concatenate(at)) >> np.uint64(64 - linear.BITS)).astype(np.int64)
    owner = np.concatenate(owners)
    return at, (SHARE_SCALE / np.maximum(counts, 1))[owner], owner


def fit(texts: DataFrame, labels: DataFrame) -> np.ndarray:
    """Learn from texts (id, text) and labels (id, label), label 1 for texts to keep; ``linear.fit`` bounds the sample."""
    return linear.fit(texts, labels, ngrams)


def score(text: Column, weights: np.ndarray, spark) -> Column:
    """The probability that a text is good, from 0 to 1. NULL counts as empty text."""
    return linear.score(text, ngrams, weights, spark)
