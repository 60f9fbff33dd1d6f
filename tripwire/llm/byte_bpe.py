"""Byte-level BPE encoding and decoding with a sentencepiece model.

The vocabulary of a rank file is written directly as a sentencepiece BPE model:
every byte of a token becomes one character, and a token's score is its
negative rank, so that the model merges pairs in the order of the ranks.  The
model doesn't normalise.  A text is first split by a pattern, and each match is
encoded on its own.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tripwire.llm import text as tx

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Contractions, words, numbers and signs with one leading blank, then white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_L, _N, _W = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
#: The same for texts in Latin-1 only, which the standard library splits faster.
SPLIT_LATIN = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_W}{_L}{_N}]+|[{_W}]+(?![^{_W}])|[{_W}]+")
#: Different matches whose ids a task remembers; then it starts afresh.
REMEMBERED = 150_000

_CHARACTER = {b: 0x100 + b for b in range(256)}
_CHARACTER_FF = chr(0x1FF)


def _varint(n: int) -> bytes:
    n, out = n & (1 << 64) - 1, bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def _characters(token: bytes) -> str:
    return token.decode("latin-1").translate(_CHARACTER)


def read_ranks(path: str) -> tuple[bytes, ...]:
    """Tokens of a rank file (base64 token and rank on each line) in the order of their ranks."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (x.split() for x in lines if x.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("the ranks must run from 0 without a gap")
    return tuple(ranks[k] for k in range(len(ranks)))


def serialise_model(tokens: tuple[bytes, ...]) -> bytes:
    """A sentencepiece model whose piece ids are the ranks of ``tokens``."""
    pieces = [_field(1, _characters(t).encode()) + _field(2, float(-rank)) + _field(3, 1) for rank, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))  # required; no byte lacks a piece
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens)) + b"".join(_field(k, -1) for k in (41, 42, 43))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normaliser)


def _split(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return SPLIT.findall(text)
    return SPLIT_LATIN.findall(text)


class ByteBpe:
    """Encodes texts to token ids (as little-endian unsigned 32-bit integers) and back."""

    def __init__(self, tokens: tuple[bytes, ...], model: bytes):
        self.tokens = tokens
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.known: dict[str, bytes] = {}
        own = self.model.encode([_characters(t) for t in tokens], num_threads=1)
        # a match that is a token as a whole is that token, even where no merges lead to it
        self.unreached = {t: struct.pack("<I", k) for k, (t, ids) in enumerate(zip(tokens, own)) if ids != [k]}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = list(map(_split, texts))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        if new:
            characters = _characters(b"\xff".join(map(str.encode, new))).split(_CHARACTER_FF)  # no text has this byte
            ids = self.model.encode(characters, num_threads=1)
            self.known.update(zip(new, map(array.tobytes, map(partial(array, "I"), ids))))
            if self.unreached:
                self.known.update((x, self.unreached[x.encode()]) for x in new if x.encode() in self.unreached)
        return [b"".join(map(self.known.__getitem__, x)) for x in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def tokenize(docs: DataFrame, rank_file: str | None = None, keep_ids: bool = True) -> DataFrame:
    """Encode every whole text of ``docs`` and decode the ids again.

    Returns the columns of ``docs`` other than the names used here, then
    n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers),
    decoded_sha256 (of the decoded bytes) and, with ``keep_ids``, token_ids.  A
    null text is encoded as an empty one.  ``rank_file`` defaults to the
    vocabulary in the folder that TOKENIZER_DIR names; the driver reads it.
    """
    tokens = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    shared = docs.sparkSession.sparkContext.broadcast((tokens, serialise_model(tokens)))  # a fixed vocabulary
    made = ["n_tokens", "ids_sha256", "decoded_sha256", *["token_ids"] * keep_ids]
    rest = [c for c in docs.columns if c.lower() not in {"n_tokens", "ids_sha256", "decoded_sha256", "token_ids"}]
    out = [c for c in rest if keep_ids or c != "text"]
    schema = tx.result_schema(docs, out, "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * keep_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(*shared.value)
        for batch in tx.slices(batches):
            ids = bpe.encode([x or "" for x in batch.column("text").to_pylist()])
            columns = [
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                pa.array([hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids]),
            ]
            if keep_ids:
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4"))))
            yield pa.record_batch([*[batch.column(c) for c in out], *columns], [*out, *made])

    return docs.select(*tx.quoted(rest)).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document, with checksums of its ids and of the decoded text."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return tokenize(docs.select("doc_id", "text"), keep_ids=False)
