"""Byte-level BPE encoding and decoding with a SentencePiece model made from the vocabulary.

The vocabulary is a file of token bytes and ranks.  Its bytes are mapped to
printable characters and written as the pieces of a SentencePiece BPE model
whose scores are the negative ranks, so that the earliest merge wins.  Nothing
is trained, and the model normalises nothing.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a text is cut before merging; merges never cross a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct pre-tokens whose ids a task remembers, and the longest one worth it.
REMEMBERED = 200_000
REMEMBERED_CHARS = 40


def _field(number: int, value: bytes | int) -> bytes:
    """One protocol-buffer field: a length-delimited value or a number."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it is printable, else the next one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def model_bytes(ranks: dict[bytes, int]) -> bytes:
    """The SentencePiece model of a vocabulary; a token's id is its rank."""
    letters = byte_characters()
    pieces = []
    for rank, token in enumerate(sorted(ranks, key=ranks.get)):
        score = np.float32(-rank).tobytes()
        pieces.append(_field(1, _field(1, "".join(letters[b] for b in token).encode()) + b"\x15" + score))
    unknown = _field(1, _field(1, b"<unk>") + b"\x15" + bytes(4) + _field(3, 2))
    trainer = _field(2, _field(3, 2) + _field(40, len(ranks)))  # model type BPE, id of <unk>
    normalizer = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join(pieces) + unknown + trainer + normalizer


class Codec:
    """Encoder and decoder of one vocabulary file (lines of base64 token and rank)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError(f"the ranks in {path} are not 0 to {len(ranks) - 1}")
        self.tokens = sorted(ranks, key=ranks.get)
        self._ranks = ranks
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(ranks))
        self._letters = {b: c for b, c in enumerate(byte_characters())}
        self._split = regex.compile(SPLIT_PATTERN)
        self._known: dict[str, list[int]] = {}

    def _merge(self, parts: Iterable[str]) -> dict[str, list[int]]:
        """Ids of pre-tokens.  One that is itself a token stays whole, whatever its merges would give."""
        found, rest = {}, []
        for part in parts:
            rank = self._ranks.get(part.encode())
            if rank is None:
                rest.append(part)
            else:
                found[part] = [rank]
        mapped = [part.encode().decode("latin-1").translate(self._letters) for part in rest]
        return found | dict(zip(rest, self._model.encode(mapped, out_type=int, num_threads=1)))

    def encode(self, text: str) -> list[int]:
        parts = self._split.findall(text)
        new = self._merge({p for p in parts if p not in self._known}) if parts else {}
        if len(self._known) + len(new) > REMEMBERED:
            new |= {p: self._known[p] for p in set(parts) if p in self._known}
            self._known = {}
        self._known.update((p, ids) for p, ids in new.items() if len(p) <= REMEMBERED_CHARS)
        known = self._known
        ids: list[int] = []
        for part in parts:
            ids += known[part] if part in known else new[part]
        return ids

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a vocabulary file, read once in each Python process."""
    return Codec(path)


def vocabulary_path(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every whole text; a null or empty text has none.

    Works row by row, so repeated rows stay repeated; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.array(codec(vocabulary).encode(t.as_py() or ""), np.int32) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, content)``: the bytes that ``(doc_id, ids)`` stand for; null ids give no bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [codec(vocabulary).decode(ids.as_py() or ()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "content"])

    return encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")) \
        .mapInArrow(run, "doc_id long, content binary")


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: digests of the ids and of what they decode to.

    ``ids_sha256`` is over the decimal ids joined by one space.  Both steps run
    in one pass, so neither ids nor texts leave the task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        digits = [str(i) for i in range(len(own.tokens))]
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column(1):
                ids = own.encode(text.as_py() or "")
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(" ".join(map(digits.__getitem__, ids)).encode()).hexdigest())
                text_digests.append(hashlib.sha256(own.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()),
                 pa.array(text_digests, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
