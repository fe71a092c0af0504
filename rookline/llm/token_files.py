"""Token ids in fixed-width bit-packed files.

Every id takes the fewest bits that hold the vocabulary. Documents lie in key
order, packed into blocks; a block knows where in it each document starts, so a
document is read by its position alone. Blocks are rows of Parquet files, which
any store that Spark writes to can hold, and which a lost task never leaves half
written.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookline.llm.texts import in_groups
from rookline.sources import fresh_dir, read_table

#: A block is closed once it holds this many ids; a document is never split.
BLOCK_IDS = 1_000_000
#: Words whose ids a process remembers before it starts anew.
REMEMBERED = 700_000
#: Letters and digits with the white space and the symbols before them.
RUN = re.compile(r"\s*+(?:[^\w\s]|_)*+[^\W_]*+")
#: White space to ``re``, but not to the tokenizer.
SEPARATORS = re.compile("[\x1c-\x1f]")

BLOCK_SCHEMA = "shard long, first long, n_ids long, width int, keys array<long>, offsets array<long>, packed binary"


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids in ``width`` bits each, lowest bit first, without gaps."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids.astype("<u4")[:, None] >> np.arange(width, dtype="<u4")) & 1
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) as uint32, reading only their bytes."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{width // 8}", stop - start, start * width // 8).astype("<u4")
    if start == stop:
        return np.zeros(0, "<u4")
    low = start * width // 8
    data = np.frombuffer(packed, np.uint8, (stop * width + 7) // 8 - low, low)
    bits = np.unpackbits(data, bitorder="little")[start * width - low * 8 :][: (stop - start) * width]
    return (bits.reshape(-1, width).astype("<u4") << np.arange(width, dtype="<u4")).sum(axis=1, dtype="<u4")


class WordEncoder:
    """Ids of whole texts by the tokenizers library, encoding each distinct word once.

    A word here is a run of letters and digits with the white space and symbols
    before it. No pre-token goes on from a letter or digit into a symbol, nor from
    anything visible into white space, so the ids of a text are those of its words
    in order. The tokenizer is built, and words are remembered, once per process.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.tokenizer = None
        self.known: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "tokenizer": None, "known": {}}

    def _encoded(self, texts: list[str]) -> Iterator[bytes]:
        if self.tokenizer is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_str(self.definition)
            self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array("I", found.ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Unsigned 32-bit ids per text."""
        words = [[] if SEPARATORS.search(t) else RUN.findall(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = [w for w in set(chain.from_iterable(words)) if w not in known]
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            known.update(zip(part, self._encoded(part)))
        return [b"".join(map(known.__getitem__, w)) if w else next(self._encoded([t])) for w, t in zip(words, texts)]


def write_tokens(docs: DataFrame, definition: str, path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and write all in ascending order of ``key``.

    ``definition`` is the tokenizer's JSON. A null text counts as empty; documents
    of one key come in a fixed order by their texts; a null key comes first.
    """
    from tokenizers import Tokenizer

    width = bits_for(max(end_id + 1, Tokenizer.from_str(definition).get_vocab_size()))
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(WordEncoder(definition))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
        .repartitionByRange(shards, "key", F.crc32("text"))
        .sortWithinPartitions("key", F.crc32("text"), "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, end = shared.value, TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        first, held, keys, offsets, parts = 0, 0, [], [], []

        def block() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(parts), "<u4"), width)
            row = {"shard": shard, "first": first, "n_ids": held, "width": width, "keys": keys, "offsets": offsets, "packed": packed}
            types = [("shard", pa.int64()), ("first", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32())]
            types += [("keys", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("packed", pa.binary())]
            return pa.RecordBatch.from_pylist([row], schema=pa.schema(types))

        for batch in batches:
            names = iter(batch.column(0).to_pylist())
            encoded = (ids + end for group in in_groups(x.as_py() for x in batch.column(1)) for ids in encoder.encode(group))
            for name, ids in zip(names, encoded):
                keys.append(name)
                offsets.append(held)
                parts.append(ids)
                held += len(ids) // 4
                if held >= BLOCK_IDS:
                    yield block()
                    first, held, keys, offsets, parts = first + held, 0, [], [], []
        if keys:
            yield block()

    ordered.mapInArrow(run, BLOCK_SCHEMA).write.parquet(path)


def block_starts(blocks: DataFrame) -> DataFrame:
    """``shard`` and ``before``: the ids of all earlier shards. One row per shard."""
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    return totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files: key, ``start`` (ids before it), ``n_tokens`` and the crc32 of its ids."""
    blocks = spark.read.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["packed"], row["width"], 0, row["n_ids"])
                ends = [*row["offsets"][1:], row["n_ids"]]
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(row["offsets"], ends)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": pa.array(row["keys"], pa.int64()),
                        "shard": pa.array([row["shard"]] * len(ends), pa.int64()),
                        "at": pa.array([row["first"] + a for a in row["offsets"]], pa.int64()),
                        "n_tokens": pa.array([b - a for a, b in zip(row["offsets"], ends)], pa.int64()),
                        "ids_crc32": pa.array(crcs, pa.int64()),
                    }
                )

    docs = blocks.mapInArrow(run, "key long, shard long, at long, n_tokens long, ids_crc32 long")
    return docs.join(F.broadcast(block_starts(blocks)), "shard").select(  # one row per shard
        "key", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_documents(spark: SparkSession, path: str, keys: list[int]) -> dict[int, np.ndarray]:
    """Ids of a few documents, unpacking nothing else of their blocks; for a repeated key, the last."""
    rows = spark.read.parquet(path).where(F.arrays_overlap("keys", F.array(*[F.lit(k).cast("long") for k in keys]))).toLocalIterator()
    found = {}
    for row in rows:
        ends = [*row["offsets"][1:], row["n_ids"]]
        for key, a, b in zip(row["keys"], row["offsets"], ends):
            if key in keys:
                found[key] = unpack(row["packed"], row["width"], a, b)
    return found


def document_token_files(spark: SparkSession, root: str, end_id: int = 2) -> DataFrame:
    """Write all documents as token files, read them back, and index what they hold."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = fresh_dir(spark, "token-files")
    write_tokens(read_table(spark, root, "documents"), definition, path, end_id)
    return read_token_index(spark, path).withColumnRenamed("key", "doc_id")
