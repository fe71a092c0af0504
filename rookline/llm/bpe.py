"""Byte-level BPE: encoding texts of any length to ids, and decoding ids to bytes.

A long text is cut into overlapping chunks. Where the pre-tokens of two
neighbours fall on the same boundary they agree from there on, so the text is cut
there and the pieces are encoded in parallel threads (the encoder releases the
interpreter lock). Spark spreads the documents.
"""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm.texts import with_text_columns
from rookline.sources import read_table

#: Splits a text into pre-tokens, which are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRE_TOKEN = regex.compile(SPLIT_PATTERN)
#: Characters of a chunk, and how far it reads on into the next one.
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500
THREADS = 4


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def resync(text: str, at: int, overlap: int = OVERLAP_CHARS) -> int | None:
    """First boundary after ``at`` that the chunks before and after it both have.

    Only boundaries between a visible character and white space count: no
    pre-token spans them, whatever stands before or after. None if there is none.
    """
    before = max(0, at - overlap)
    left = {before + m.start() for m in PRE_TOKEN.finditer(text[before : at + overlap])}
    for m in PRE_TOKEN.finditer(text[at : at + overlap]):
        p = at + m.start()
        if p in left and text[p].isspace() and text[p] not in "\x1c\x1d\x1e\x1f" and not text[p - 1].isspace():
            return p
    return None


def pieces(text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[str]:
    """Pieces of a text that encode separately to what the whole text encodes to."""
    cuts = sorted({p for at in range(chunk, len(text), chunk) if (p := resync(text, at, overlap))})
    return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]


class ByteEncoder:
    """Ranks of a vocabulary; the encoder is built once per process, where it is first used."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._built = None

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "_built": None}

    def _encoder(self):
        if self._built is None:
            import tiktoken

            size = max(self.ranks.values()) + 1
            raw = [b""] * size
            for token, rank in self.ranks.items():
                raw[rank] = token
            self._built = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={}), raw
        return self._built

    def encode(self, text: str) -> list[int]:
        encoder, _ = self._encoder()
        if len(text) <= CHUNK_CHARS:
            return encoder.encode_ordinary(text)
        parts = encoder.encode_ordinary_batch(pieces(text), num_threads=THREADS)
        return [i for part in parts for i in part]

    def decode(self, ids: list[int]) -> bytes:
        _, raw = self._encoder()
        return b"".join(map(raw.__getitem__, ids))


def encode_texts(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``; a null or empty text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(ByteEncoder(path))
    return with_text_columns(docs, lambda: lambda texts: [(shared.value.encode(t),) for t in texts], "token_ids array<int>", text)


def decode_ids(tokens: DataFrame, path: str, ids: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded``, the bytes of all ids in order; null ids have no bytes.

    The bytes of single ids are joined as they are, so a character that spans two
    ids comes out whole.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(ByteEncoder(path))

    @F.pandas_udf("binary")
    def decode(column):
        return column.map(lambda x: b"" if x is None else shared.value.decode(x))

    return tokens.withColumn("decoded", decode(ids))


def token_digests(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Token count and digests of the ids and of the bytes they decode to, per text.

    Ids are hashed as little-endian unsigned 32-bit integers. They never leave the
    task, so only digests are written.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteEncoder(path))

    def one(content: str) -> tuple[int, str, str]:
        ids = shared.value.encode(content)
        return len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(shared.value.decode(ids)).hexdigest()

    return with_text_columns(docs, lambda: lambda texts: [one(t) for t in texts], "n_tokens long, ids_sha256 string, decoded_sha256 string", text)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again, with digests of both."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return token_digests(docs, rank_file()).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
