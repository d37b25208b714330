"""Toxicity of texts whose words may be disguised.

Writers hide insults by swapping letters for similar signs, repeating letters
or spacing them out. The noisy-channel model takes each suspicious run of text
as a lattice of possible plain spellings. A character trigram model counted
over the whole corpus says how likely each spelling is, the channel says how
likely the disguise is, and the Viterbi algorithm finds the best path. A
classifier then scores the restored text.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.llm import linear
from aerostar.llm.words import mix, slices

# Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "€": "e", "+": "t"}
SIGNS = "0-9@$!+€|"  # the same signs as a set in a pattern
# Words that may be disguised: signs among, before or after letters, a letter three times, single letters or signs with marks between.
SUSPICIOUS = (rf"\p{{L}}[{SIGNS}]+\p{{L}}|^[{SIGNS}]+\p{{L}}{{2}}|\p{{L}}[{SIGNS}]*[0-9@$+€|][!?.,;:]*$|" + "|".join(c * 3 for c in string.ascii_lowercase)
              + rf"|^[\p{{L}}{SIGNS}]([.*_-][\p{{L}}{SIGNS}]){{2,}}[!?.,;:]*$")
GAPS = " .*_-"
SPACED_LETTERS = 3
ALPHABET = 64
REMEMBERED_CHARS = 64  # longer runs are decoded anew each time
# Costs in nats: reading a sign as a letter, dropping a repeated letter, closing a gap, keeping a sign.
SWAP, DROP, CLOSE, KEEP = 1.0, 0.5, 0.3, 4.0
PREFIXES = (4, 5, 6)


def codes(text: np.ndarray) -> np.ndarray:
    """Characters as numbers under 64: 0 for other signs, a-z, then the Latin letters from ß to ÿ."""
    return np.where((text >= 97) & (text <= 122), text - 96, np.where((text >= 223) & (text <= 255), text - 196, 0))


def count_trigrams(texts: DataFrame, column: str) -> np.ndarray:
    """Log probabilities of a character after two others, counted over every text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(ALPHABET**3, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                letters = codes(np.frombuffer(" ".join(["", *pc.utf8_lower(part).to_pylist(), ""]).encode("utf-32-le", "replace"), np.uint32).astype(np.int32))
                letters = letters[np.append(True, (letters[1:] > 0) | (letters[:-1] > 0))]
                seen += np.bincount((letters[:-2] * ALPHABET + letters[1:-1]) * ALPHABET + letters[2:], minlength=ALPHABET**3)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"trigram": pa.array(used, pa.int32()), "n": pa.array(seen[used])})

    rows = (texts.select(column).mapInArrow(count, "trigram int, n long")
            .groupBy("trigram").agg(F.sum("n").alias("n")).collect())  # at most 64^3 rows
    counts = np.full(ALPHABET**3, 0.05)
    for trigram, n in rows:
        counts[trigram] += n
    counts = counts.reshape(-1, ALPHABET)
    return np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32).ravel()


def decode(run: str, model: np.ndarray) -> str:
    """The most likely plain spelling of one suspicious run, by Viterbi search.

    A state is the last two letters' codes. Each character may stand for
    itself, for a look-alike letter, or for nothing (a repeat or a gap). Paths
    share their beginnings, so time and memory grow with the run's length only.
    """
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    gaps = len(run) > 2 and all(c in GAPS if i % 2 else c.isalpha() or c in LOOKALIKES for i, c in enumerate(run))
    for i, c in enumerate(run):
        if gaps and i % 2:
            choices = [("", CLOSE)] + [(" ", 0.0)] * (c == " ")
        else:
            choices = [(letter, SWAP) for letter in LOOKALIKES.get(c, "")] + [(c, 0.0 if c.isalpha() else KEEP)]
        if i and c == run[i - 1] and c.isalpha():
            choices.append(("", DROP))
        after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (cost, path) in best.items():
            for letter, price in choices:
                if letter:
                    code = ord(letter) - 96 if "a" <= letter <= "z" else ord(letter) - 196 if "ß" <= letter <= "ÿ" else 0
                    state, price = (b, code), price - float(model[(a * ALPHABET + b) * ALPHABET + code])
                else:
                    state = (a, b)
                if state not in after or cost + price < after[state][0]:
                    after[state] = (cost + price, (path, letter) if letter else path)
        best = after
    _, (_, path) = min(best.items(), key=lambda end: end[1][0] - float(model[(end[0][0] * ALPHABET + end[0][1]) * ALPHABET]))
    plain = []
    while path:
        path, letter = path
        plain.append(letter)
    return "".join(reversed(plain))


def decoder(model: np.ndarray) -> Callable[[str], str]:
    """``decode`` with a memory of short runs."""
    short = functools.lru_cache(100_000)(lambda run: decode(run, model))
    return lambda run: short(run) if len(run) <= REMEMBERED_CHARS else decode(run, model)


def restore(texts: pa.Array, decoded: Callable[[str], str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of many texts with disguises decoded: distinct words, and for each place its word and its text.

    Single letters in a row, or signs that look like letters among them, are decoded as one run; the run's other places get the empty word.
    """
    split = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    words = split.flatten().dictionary_encode()
    index, known = words.indices.to_numpy().copy(), words.dictionary.to_numpy(zero_copy_only=False).tolist()
    for i in np.flatnonzero(pc.match_substring_regex(words.dictionary, SUSPICIOUS).to_numpy(zero_copy_only=False)):
        core = known[i].rstrip("!?.,;:")
        if any(map(str.isalpha, core)):
            known[i] = decoded(core) + known[i][len(core):]
    letter = np.array([len(w) == 1 and (w.isalpha() or w in LOOKALIKES) for w in known], bool)[index] if known else np.zeros(0, bool)
    edge = np.flatnonzero(np.diff(np.concatenate([[0], np.where(letter, owner + 1, 0), [0]])))
    empty = len(known)
    known.append("")
    for a, b in zip(edge, edge[1:]):
        if b - a >= SPACED_LETTERS and letter[a]:
            run = " ".join([known[i] for i in index[a:b]])
            if not any(map(str.isalpha, run)):
                continue
            known.append(decoded(run))
            index[a:b] = [len(known) - 1, *[empty] * (b - a - 1)]
    return pa.array(known, pa.string()), index, owner


def distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]


def stems(words: pa.Array, index: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words and word beginnings of each text, each counted once."""
    split = pc.split_pattern_regex(words, r"[^\p{L}]+")
    parts, names = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64), split.flatten()
    used = distinct((owner << 32) + index)
    owner, index = used >> 32, used & (2**32 - 1)
    ends = np.cumsum(parts[index])
    place = np.arange(ends[-1] if len(ends) else 0) + np.repeat((np.cumsum(parts) - parts)[index] - ends + parts[index], parts[index])
    owner = np.repeat(owner, parts[index])
    keys = []
    for salt, size in enumerate((None, *PREFIXES)):
        spelled = names if size is None else pc.utf8_slice_codeunits(names, 0, size)
        known = pd.util.hash_array(spelled.to_numpy(zero_copy_only=False), categorize=False)
        at = (mix(known + np.uint64(salt)) >> np.uint64(64 - linear.BITS)).astype(np.int64)
        keys.append((owner << linear.BITS) + at[place])
    keys = distinct(np.concatenate(keys))
    return keys & (2**linear.BITS - 1), np.ones(len(keys)), keys >> linear.BITS


class Restored:
    """Features of restored texts; each worker remembers the runs it has decoded."""

    def __init__(self, model: np.ndarray) -> None:
        self.model = model

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if "decoded" not in self.__dict__:
            self.decoded = decoder(self.model)
        return stems(*restore(texts, self.decoded))

    def __getstate__(self) -> dict:
        return {"model": self.model}


def fit(texts: DataFrame, labels: DataFrame, model: np.ndarray) -> np.ndarray:
    """Learn from texts (id, text) and labels (id, label), label 1 for toxic texts; ``linear.fit`` bounds the sample.

    The strong penalty keeps only words that several toxic texts share.
    """
    return linear.fit(texts, labels, Restored(model), epochs=5, alpha=1.0, l1=10.0, l2=0.0)


def score(text: Column, weights: np.ndarray, model: np.ndarray, spark) -> Column:
    """The probability that a text is toxic, from 0 to 1. NULL counts as empty text."""
    return linear.score(text, Restored(model), weights, spark)


def restored(text: Column, model: np.ndarray) -> Column:
    """The whole text in lower case with its disguised words spelled out and single spaces; NULL becomes empty."""
    @F.arrow_udf("string")
    def plain(texts: pa.Array) -> pa.Array:
        decoded, out = decoder(model), []
        for part in slices(texts):
            words, index, owner = restore(part, decoded)
            ends, spelled = np.searchsorted(owner, np.arange(len(part) + 1)), words.to_numpy(zero_copy_only=False)[index]
            out += [" ".join(filter(None, spelled[a:b])) for a, b in zip(ends, ends[1:])]
        return pa.array(out, pa.string())

    return plain(text)
