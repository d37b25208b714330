"""Byte-pair encoding and decoding as streaming transducers.

A merge list fixes how far text still to come can change tokens already
formed. ``lookahead`` computes that distance from the merges. The encoder then
reads a word in pieces, emits each token as soon as no later symbol can touch
it, and holds only the symbols within that distance, so its memory does not
grow with the length of a word.

The decoder is a state machine over token ids: its state is the incomplete
character at the end of the bytes so far.
"""

from __future__ import annotations

import codecs
import functools
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from aerostar.llm.words import slices

SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The split pattern of the vocabulary's own file, with white space spelled out.
WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACES}\p{{L}}\p{{N}}]+"
KNOWN_WORDS = 400_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Merges:
    """A merge list with word ends, and what follows from it."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], word_end: str = "") -> None:
        self.ids = vocabulary
        self.word_end = word_end
        self.rank = {pair: i for i, pair in reversed(list(enumerate(map(tuple, merges))))}
        self.lookahead = self._lookahead()

    def _lookahead(self) -> int:
        """How many symbols before the end of the input can still change.

        Follow the last boundary that two inputs with a common start share. A
        merge (left, right) moves it back over ``left`` only if one of the
        inputs has ``right`` after it. After a move over x, the token there
        begins with x, so the next such merge has a right part that begins, in
        its own merge tree, with x. It also comes later in the list. The
        farthest chain of such merges bounds the distance.
        """
        size = lambda token: len(token.removesuffix(self.word_end)) if self.word_end else len(token)
        first = {a + b: a for a, b in self.rank}
        farthest: dict[str, int] = {}
        for left, right in sorted(self.rank, key=self.rank.__getitem__):
            before, part = 0, right
            while part is not None:
                before = max(before, farthest.get(part, 0))
                part = first.get(part)
            farthest[left] = max(farthest.get(left, 0), before + size(left))
        return max(farthest.values(), default=0)

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the merges, the earliest in the list first, from left to right."""
        symbols, rank, never = list(symbols), self.rank.get, len(self.rank)
        ranks = [rank(pair, never) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]), never)
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]), never)
        return symbols

    def stream(self, symbols: Sequence[str]) -> Iterator[str]:
        """Tokens of one word, each emitted once no later symbol can change it."""
        size = 4 * self.lookahead + 64
        if len(symbols) <= size:
            yield from self.merge(symbols)
            return
        held: list[str] = []
        for symbol in symbols:
            held.append(symbol)
            if len(held) >= size:
                stable, done = len(held) - self.lookahead, 0
                for token in self.merge(held):
                    if done + len(token) > stable:
                        break
                    done += len(token)
                    yield token
                held = held[done:]
        yield from self.merge(held)


class Pieces:
    """Byte strings by number, joined for many numbers at once."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.size = np.array([len(p) for p in pieces])
        self.first = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(pieces), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        size = self.size[ids]
        ends = np.cumsum(size)
        return self.data[np.repeat(self.first[ids] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


class Encoder:
    """Encode and decode with a vocabulary file of lower-case words with ends."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.merges = Merges(model["vocab"], (m if isinstance(m, list) else m.split(" ") for m in model["merges"]),
                             model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in {**model["vocab"], **self.special}.items()}
        self.letters = byte_letters()
        self.find = regex.compile(WORDS).findall
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.known: dict[str, tuple[int, ...]] = {}

    def _word(self, word: str) -> tuple[int, ...]:
        """Ids of one word; short words are remembered."""
        merges, letters = self.merges, self.letters
        spelled = word if word.isascii() and word.isprintable() else "".join([letters[b] for b in word.encode("utf-8", "replace")])
        symbols = [*spelled]
        symbols[-1] += merges.word_end
        ids = tuple([merges.ids[token] for token in (merges.merge(symbols) if len(symbols) < 64 else merges.stream(symbols))])
        if len(word) < 64:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            self.known[word] = ids
        return ids

    def _plain(self, text: str, ids: list[int]) -> None:
        known, add = self.known.get, ids.extend
        for word in self.find(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()):
            add(known(word) or self._word(word))

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        if self.cut is None or not any(s in text for s in self.special):
            self._plain(text, ids)
            return ids
        for part in self.cut(text):
            if part in self.special:
                ids.append(self.special[part])
            else:
                self._plain(part, ids)
        return ids

    @functools.cached_property
    def _listing(self) -> Pieces:
        return Pieces([(self.names.get(i, "") + " ").encode() for i in range(max(self.names) + 1)])

    @functools.cached_property
    def _texts(self) -> Pieces:
        """What each id stands for in bytes; a space follows words and special tokens."""
        byte, end = {c: b for b, c in enumerate(self.letters)}, self.merges.word_end

        def text(i: int) -> bytes:
            name = self.names.get(i, "")
            if name in self.special:
                return name.encode() + b" "
            ends = bool(end) and name.endswith(end)
            return bytes(byte[c] for c in (name.removesuffix(end) if ends else name)) + b" " * ends

        return Pieces([text(i) for i in range(max(self.names) + 1)])

    def spell(self, ids: np.ndarray) -> str:
        """Token names joined by spaces: this vocabulary's own decoding, which names no other decoder."""
        return self._listing.join(ids)[:-1].decode()

    def read(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text from ids that arrive in chunks, words parted by single spaces.

        A character whose bytes are spread over tokens appears when its last
        byte has arrived; bytes that form no character become U+FFFD.
        """
        state, gap = codecs.getincrementaldecoder("utf-8")("replace"), ""
        for chunk in chunks:
            text = gap + state.decode(self._texts.join(np.asarray(chunk, np.int64)))
            gap = " " if text.endswith(" ") else ""
            yield text.removesuffix(" ")
        rest = state.decode(b"", True)
        yield gap + rest if rest else ""


@functools.cache
def _encoder(name: str) -> Encoder:
    return Encoder(name if os.path.exists(name) else SparkFiles.get(os.path.basename(name)))


class Tokenizer:
    """Column functions that encode and decode with one vocabulary file.

    ``path`` is a file that the driver reads; Spark ships it to every executor.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        spark.sparkContext.addFile(path)
        self.name = os.path.basename(path)

    def encode(self, text: Column) -> Column:
        """Ids of the whole text as array<int>. NULL and empty text have none."""
        name = self.name

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            encoder, parts = _encoder(name), []
            for part in slices(texts):
                ids = [np.array(encoder.encode(t), np.int32) for t in part.to_pylist()]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                parts.append(pa.ListArray.from_arrays(ends, np.concatenate(ids)))
            return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

        return encode(text)

    def _decoded(self, ids: Column, decode) -> Column:
        name = self.name

        @F.arrow_udf("string")
        def decoded(lists: pa.Array) -> pa.Array:
            encoder = _encoder(name)
            return pa.array([decode(encoder, x.values.to_numpy() if x.is_valid else np.zeros(0, np.int32)) for x in lists], pa.string())

        return decoded(ids)

    def spell(self, ids: Column) -> Column:
        """The tokens' names joined by single spaces, as the vocabulary's own library decodes."""
        return self._decoded(ids, Encoder.spell)

    def decode(self, ids: Column) -> Column:
        """The text that the ids stand for: lower case, words parted by single spaces."""
        return self._decoded(ids, lambda encoder, x: "".join(encoder.read([x])))
