"""Byte-level BPE with a sentencepiece model made from a rank file.

The vocabulary (base64 token and rank per line) is serialised as a
sentencepiece BPE model: each byte becomes one character, each token a piece
with its negative rank as score, and normalisation is the identity.  The
model then merges exactly as the ranks say.  Texts are split into pre-tokens,
which are encoded one by one; ids are decoded by looking up their bytes.

The ids of a null text are empty, as those of an empty one.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.common import read, slices, texts, tokenizer_file

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# How texts are split before merging.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Byte b is written as character 0x4E00 + b: letters without case or composition.
FIRST_CHARACTER = 0x4E00
CACHED_PRE_TOKENS = 400_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens in the order of their ranks, which must be 0, 1, 2, ..."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, filter(bytes.strip, lines)))
    if [r for r, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks have gaps")
    return [token for _, token in ranked]


def as_characters(token: bytes) -> str:
    return "".join([chr(FIRST_CHARACTER + b) for b in token])


def _field(number: int, value) -> bytes:
    """One protocol buffer field: bytes, a float or an integer."""
    def varint(n: int) -> bytes:
        n &= (1 << 64) - 1
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """A sentencepiece model whose piece ids are the tokens' ranks; the unknown piece follows them."""
    pieces = [_field(1, as_characters(t).encode()) + _field(2, -float(rank)) + _field(3, 1) for rank, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens)) + b"".join(_field(n, -1) for n in (41, 42, 43))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normaliser)


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, tokens: Sequence[bytes]):
        self.tokens = tokens
        self.whole = {t: struct.pack("<I", rank) for rank, t in enumerate(tokens)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens))
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(PRE_TOKEN).findall

    def encode(self, batch: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.split(t) for t in batch]
        known = self.known
        new = list({p for parts in split for p in parts if p not in known})
        if len(known) + len(new) > CACHED_PRE_TOKENS:
            known.clear()
            new = list({p for parts in split for p in parts})
        data = [p.encode("utf-8", "replace") for p in new]
        merge = []
        for p, d in zip(new, data):
            if d in self.whole:  # a pre-token that is a token needs no merging
                known[p] = self.whole[d]
            else:
                merge.append((p, as_characters(d)))
        for (p, _), ids in zip(merge, self.model.encode([c for _, c in merge], num_threads=1)):
            known[p] = np.array(ids, "<u4").tobytes()
        return [b"".join([known[p] for p in parts]) for parts in split]

    def decode(self, ids: bytes) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


@lru_cache(maxsize=1)
def byte_bpe(tokens: tuple[bytes, ...]) -> ByteBpe:
    """One coder for all tasks of a Python worker, so that they share the pre-tokens it knows."""
    return ByteBpe(tokens)


def encode_texts(docs: DataFrame, tokens: list[bytes], decoded: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids`` (little-endian unsigned 32-bit), and with ``decoded`` the bytes the ids stand for."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_bpe(tuple(tokens))
        for batch in slices(batches, 256):
            ids = coder.encode(texts(batch))
            columns = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()), "ids": pa.array(ids, pa.binary())}
            if decoded:
                columns["decoded"] = pa.array([coder.decode(i) for i in ids], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens long, ids binary" + ", decoded binary" * decoded)


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    coded = encode_texts(read(spark, folder, "documents"), read_ranks(vocabulary or tokenizer_file(VOCABULARY)), decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
