"""Document fingerprints from Lempel-Ziv phrases.

A compressor's dictionary says what a text is made of. Each text is parsed into
the phrases that a Lempel-Ziv dictionary would gain from it, the phrases are
hashed, and the smallest hashes are the fingerprint. The share of equal hashes of
two fingerprints estimates how much of their dictionaries the texts share, which
is close to how well one compresses with the help of the other.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rookline.llm.texts import with_text_columns
from rookline.sources import read_table

#: Hashes in a fingerprint; the error of a likeness is about 1/sqrt(SIZE).
SIZE = 128


def extend_phrases(text: str, ends: list[int], hashes: list[int]) -> None:
    """Parse ``text`` on from the last of ``ends``, adding the end and hash of each new phrase.

    A phrase is the shortest string from where the last one ended that is not a
    phrase yet. What is left at the end is one already.
    """
    seen = {text[a:b] for a, b in zip([0, *ends], ends)}
    add, start, first = seen.add, ends[-1] if ends else 0, len(ends)
    for end in range(start + 1, len(text) + 1):
        phrase = text[start:end]
        if phrase not in seen:
            add(phrase)
            ends.append(end)
            start = end
    known = ends[first:]
    hashes += [xxh64_intdigest(text[a:b]) >> 32 for a, b in zip([ends[first - 1] if first else 0, *known], known)]


def signature(hashes: list[int]) -> frozenset[int]:
    """The smallest distinct hashes, ``SIZE`` at most."""
    return frozenset(np.unique(np.array(hashes, np.uint32))[:SIZE].tolist())


def as_text(found: frozenset[int]) -> str:
    return "".join(f"{h:08x}" for h in sorted(found))


def likeness(a: frozenset[int], b: frozenset[int]) -> float:
    """Estimated share of common phrases, 0 to 1; two texts without phrases are alike."""
    smallest = sorted(a | b)[:SIZE]
    return len(a & b & set(smallest)) / len(smallest) if smallest else 1.0


def fingerprint_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, 8 hexadecimal digits per hash; empty for a null or empty text."""

    def one(content: str) -> tuple[str]:
        hashes: list[int] = []
        extend_phrases(content, [], hashes)
        return (as_text(signature(hashes)),)

    return with_text_columns(docs, lambda: lambda texts: [one(t) for t in texts], "fingerprint string", text)


def in_key_order(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``shard``, ``borrowed``, ``key``, ``text``: range shards in ascending key order, each followed by its successor's first row.

    So each task sees the next document of every one of its own, without a sort of
    all texts in one place. The last shard borrows the very first row. A null key
    comes first; rows of one key are ordered by text.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest = -(1 << 63)
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(lowest)).alias("at"), F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    cuts = sorted({int(x) for x in rows.approxQuantile("at", [i / shards for i in range(1, shards)], 0.2 / shards)})
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))]) if cuts else F.array(F.lit(1))
    splits = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array(F.lit(lowest))
    # Binary search: how many splits are at or below the key.
    shard = F.aggregate(
        steps, F.lit(0), lambda n, step: F.when((n + step <= len(cuts)) & (F.get(splits, n + step - 1) <= F.col("at")), n + step).otherwise(n)
    )
    placed = rows.withColumn("shard", shard)
    first = {r["shard"]: r["at"] for r in placed.groupBy("shard").agg(F.min("at").alias("at")).collect()}  # one row per shard
    if not first:
        return placed.select("shard", F.lit(False).alias("borrowed"), "key", "text")
    used = sorted(first)
    before = dict(zip(used, [used[-1], *used]))
    heads = F.array(*[F.lit(first.get(s)).cast("long") for s in range(used[-1] + 1)])
    lenders = F.array(*[F.lit(before.get(s)).cast("int") for s in range(used[-1] + 1)])
    own = F.struct(F.col("shard").cast("int").alias("shard"), F.lit(False).alias("borrowed"))
    lent = F.struct(F.get(lenders, F.col("shard")).alias("shard"), F.lit(True).alias("borrowed"))
    return (
        placed.withColumn("to", F.explode(F.when(F.get(heads, F.col("shard")) == F.col("at"), F.array(own, lent)).otherwise(F.array(own))))
        .select("to.shard", "to.borrowed", "at", "key", "text")
        .repartitionById(used[-1] + 1, F.col("shard"))
        .sortWithinPartitions("shard", "borrowed", "at", "text")
        .select("shard", "borrowed", "key", "text")
    )


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how near they are.

    The copy's last quarter (rounded down) is replaced by as much of the start of
    the next document's text, or all of it if that is shorter. ``near_next`` compares
    with the whole next document. The parse of the common start is shared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        for batch in batches:
            out = []
            texts = batch.column(3)
            for i, (shard, borrowed, name) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(3)))):
                if borrowed and (held is None or held[0] != shard):
                    continue
                content = texts[i].as_py()
                ends: list[int] = []
                hashes: list[int] = []
                extend_phrases(content, ends, hashes)
                mark = signature(hashes)
                if held is not None and held[0] == shard:
                    _, last, old, old_ends, old_hashes, old_mark = held
                    quarter = len(old) // 4
                    edited = old[: len(old) - quarter] + content[:quarter]
                    common = bisect_right(old_ends, len(old) - quarter)
                    new_ends, new_hashes = old_ends[:common], old_hashes[:common]
                    extend_phrases(edited, new_ends, new_hashes)
                    new_mark = signature(new_hashes)
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    out.append((last, len(old), digest, as_text(old_mark), as_text(new_mark), likeness(old_mark, new_mark), likeness(old_mark, mark)))
                held = None if borrowed else (shard, name, content, ends, hashes, mark)
            columns = zip(*out) if out else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return in_key_order(docs, key, text).mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and see how far an edit and the next document move it."""
    return compare_with_edits(read_table(spark, root, "documents"))
