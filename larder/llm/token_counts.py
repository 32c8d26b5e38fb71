"""Exact token counts at every prefix of a text.

For byte-pair encodings with word ends, the last token of each prefix of a word
follows from the last tokens of its shorter prefixes: it is the one vocabulary
entry that ends there and that no merge would join or break at its left edge.
One pass over a word therefore gives the number of tokens at each of its
characters, and a text's table answers where a token budget cuts it, or what a
truncated text costs, without encoding again.

Positions are those of the text as the tokenizer sees it: composed (NFC), lower
case, words between single spaces, none at the end.  Special strings count as one token where
they are complete, and white space around them is left out too.  Null and empty texts have no prefix and no token.
"""

from __future__ import annotations

import gc
import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.common import read, slices, texts, tokenizer_file

VOCABULARY = "word_bpe_49k.json"
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
LIMIT = 2048
CACHED = 1_000_000
SHARED = 16  # longer beginnings are rarely met twice
# Contractions are split off whole; with the last letter missing they are an apostrophe and a word.
SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_CONTRACTIONS = ("'re", "'ve", "'ll")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class Computed(dict):
    """A dictionary that computes what it lacks."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value


class PrefixCounter:
    """Counts for the tokenizer described by ``config``, the text of its JSON file."""

    def __init__(self, config: str):
        model = json.loads(config)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["model"]["merges"]]
        self.joined = {pair: rank for rank, pair in enumerate(merges)}
        self.made = {a + b: (rank, a, b) for rank, (a, b) in enumerate(merges)}
        if len(self.made) < len(merges):
            raise ValueError("a token with several merges has no single last step")
        self.vocabulary = model["model"]["vocab"]
        self.special = re.compile("(" + "|".join(re.escape(t["content"]) for t in model["added_tokens"]) + ")")
        self.characters = byte_characters()
        self.split = regex.compile(WORD).findall
        self.fits: dict[tuple[str, str], bool] = {}
        self.known = Computed(self.piece)
        # By beginning of a word: its last token, its tokens, and its tokens if the word ended there.
        self.states: dict[str, tuple[str, int, int]] = {}

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` ends with these two tokens.

        Undoes the merges at the border, latest first.  Two parts that existed
        side by side must have no merge of their own that came earlier.
        """
        key = left, right
        if key not in self.fits:
            before = len(self.joined)
            while (fits := self.joined.get((left, right), before) >= before) and (left in self.made or right in self.made):
                a, b = self.made.get(left, (-1,))[0], self.made.get(right, (-1,))[0]
                if b >= a:  # of equal merges the one on the left comes first
                    before, right = b + 1, self.made[right][1]
                else:
                    before, left = a, self.made[left][2]
            if len(self.fits) > CACHED:
                self.fits.clear()
            self.fits[key] = fits
        return self.fits[key]

    def ending_with(self, form: str, end: str, last: list[str]) -> tuple[str, int]:
        """The last token of ``form + end``, and where it starts; ``last`` has those of all shorter forms."""
        fits, vocabulary = self.fits, self.vocabulary
        for start in range(len(form) - 1, 0, -1):
            token = form[start:] + end
            if token in vocabulary:
                key = last[start], token
                if (fits[key] if key in fits else self.stay_apart(*key)):
                    return token, start
        return form + end, 0

    def word(self, word: str) -> list[int]:
        """Tokens of the first 1, 2, ... characters of a pre-token."""
        data = None if word.isascii() else word.encode("utf-8", "replace")
        form = word if data is None else "".join([self.characters[b] for b in data])
        last, count, out, states = [""], [0], [], self.states
        for i in range(1, len(form) + 1):
            part = form[:i]
            # Words that begin alike share the work on what they have in common.
            if i > SHARED or part not in states:
                token, start = self.ending_with(part, "", last)
                state = token, count[start] + 1, count[self.ending_with(part, WORD_END, last)[1]] + 1
                if i <= SHARED:
                    states[part] = state
            else:
                state = states[part]
            last.append(state[0])
            count.append(state[1])
            if data is None or i == len(form) or data[i] & 0xC0 != 0x80:
                out.append(state[2])
        if word in _CONTRACTIONS:
            out[1] = self.word("'")[0] + self.word(word[1])[0]
        return out

    def piece(self, piece: str) -> bytes:
        """Counts for each prefix of a text without white space, and once more for the space after it."""
        if piece.isalpha():
            out = self.word(piece)
        else:
            out = []
            for word in self.split(piece):
                total = out[-1] if out else 0
                out += [total + n for n in self.word(word)] if total else self.word(word)
        return array("i", [*out, out[-1]]).tobytes()

    def plain(self, text: str) -> np.ndarray:
        """Counts for each prefix of a text without special strings."""
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # Python takes four control characters for white space that the tokenizer doesn't.
        pieces = [p for p in SPACES.split(text) if p] if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        if not pieces:
            return np.empty(0, np.int32)
        for cache in (self.known, self.states):
            if len(cache) > CACHED:
                cache.clear()
        found = list(map(self.known.__getitem__, pieces))
        counts = np.frombuffer(b"".join(found), np.int32)
        ends = np.fromiter(map(len, found), np.int64, len(found)).cumsum() // 4
        totals = counts[ends - 1].cumsum()
        return (counts + np.repeat(np.concatenate([[0], totals[:-1]]), np.diff(ends, prepend=0)))[:-1]

    def text(self, text: str) -> np.ndarray:
        """Tokens of the first 1, 2, ... characters of ``text``."""
        parts = self.special.split(text)
        if len(parts) == 1:
            return self.plain(text).astype(np.int32)
        out, total = [], 0
        for i in range(0, len(parts), 2):
            mark = parts[i + 1] if i + 1 < len(parts) else ""
            own = self.plain(parts[i])
            out.append(total + (self.plain(parts[i] + mark[:-1]) if mark else own))
            total += (own[-1] if len(own) else 0) + bool(mark)
            if mark:
                out.append(np.array([total]))
        return np.concatenate(out).astype(np.int32)


@lru_cache(maxsize=1)
def prefix_counter(config: str) -> PrefixCounter:
    """One counter for all tasks of a Python worker, so that they share what it has computed."""
    return PrefixCounter(config)


def count_prefixes(docs: DataFrame, config: str) -> DataFrame:
    """``doc_id, prefix_tokens``: entry i is the number of tokens of the first i characters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(config)
        gc.disable()  # the caches hold millions of small objects and no cycles
        try:
            for batch in slices(batches, 256):
                found = [counter.text(t) for t in texts(batch)]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))],
                                                 names=["doc_id", "prefix_tokens"])
        finally:
            gc.enable()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, prefix_tokens array<int>")


def tokens_of_prefix(table: Column, characters: Column | None = None) -> Column:
    """Tokens of the first ``characters`` characters, or of the whole text."""
    at = F.size(table) if characters is None else F.least(characters, F.size(table))
    return F.when(at > 0, F.get(table, at - 1)).otherwise(0)


def longest_prefix(table: Column, budget: int) -> Column:
    """Characters of the longest prefix of at most ``budget`` tokens."""
    fits = F.reverse(F.transform(table, lambda n: n <= budget))
    at = F.array_position(fits, True)
    return F.when(at > 0, F.size(table) - at + 1).otherwise(0).cast("int")


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context limit."""
    with open(vocabulary or tokenizer_file(VOCABULARY), encoding="utf-8") as file:
        config = file.read()
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    # The id column may hold anything; here it also carries the size past the counting.
    docs = read(spark, folder, "documents").select(F.struct("doc_id", size.alias("n_bytes")).alias("doc_id"), "text")
    tokens = tokens_of_prefix(F.col("prefix_tokens")).cast("long")
    return count_prefixes(docs, config).select("doc_id.doc_id", "doc_id.n_bytes", tokens.alias("n_tokens"), (tokens > LIMIT).alias("over_limit"))
