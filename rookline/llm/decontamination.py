"""Find and remove documents that quote benchmark items.

The 13-word windows of all items form a set that every executor holds. Documents
are scanned by rolling hashes of their windows, and each hit is verified on the
words themselves.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm.texts import with_text_columns
from rookline.llm.words import byte_table, split_words, window_hashes
from rookline.sources import read_table

WINDOW = 13
#: A document is contaminated if at least one word in so many is hit.
ONE_IN = 20
#: Characters of items whose windows are held at once; more items take another pass each.
ITEM_CHARS = 2_000_000

#: Words consist of ASCII letters and digits and of all characters beyond ASCII.
TABLE = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


class ItemWindows:
    """Windows of a bounded number of items: by length, their hashes; and by words, their items."""

    def __init__(self, items: list[tuple[str, str]]):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        hashes = defaultdict(set)
        for name, text in items:
            words = split_words([text], TABLE)
            length = min(WINDOW, len(words.starts))
            if length:
                hashes[length].update(window_hashes(words.hashes(), length).tolist())
                for i in range(len(words.starts) - length + 1):
                    self.items[words.joined(i, i + length)].add(name)
        self.hashes = {n: np.array(sorted(h), np.uint64) for n, h in sorted(hashes.items())}
        # A quick first test on the top 20 bits of a hash.
        self.maybe = {n: np.bincount((h >> np.uint64(44)).astype(np.int64), minlength=1 << 20) > 0 for n, h in self.hashes.items()}

    def scan(self, texts: list[str]) -> list[tuple]:
        """Per text: its words, merged hit ranges of word positions, and the items found."""
        words = split_words(texts, TABLE)
        hashes, counts = words.hashes(), np.diff(words.first)
        ends = np.repeat(words.first[1:], counts)
        hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
        found: dict[int, set[str]] = defaultdict(set)
        for length, known in self.hashes.items():
            rolled = window_hashes(hashes, length)
            at = np.flatnonzero(self.maybe[length][(rolled >> np.uint64(44)).astype(np.int64)])
            at = at[ends[at] >= at + length]
            at = at[np.isin(rolled[at], known)]
            for i, text in zip(at.tolist(), (np.searchsorted(words.first, at, "right") - 1).tolist()):
                if (names := self.items.get(words.joined(i, i + length))) is not None:
                    hits[text].append((i - int(words.first[text]), i - int(words.first[text]) + length))
                    found[text] |= names
        return [(int(n), _merged(hits[t]) if t in hits else [], sorted(found[t]) if t in found else []) for t, n in enumerate(counts)]


def _merged(ranges: list[tuple[int, int]]) -> list[dict]:
    out: list[list[int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1][1] = max(b, out[-1][1])
        else:
            out.append([a, b])
    return [{"start": a, "end": b} for a, b in out]


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` (ids found, sorted as strings), ``hit_ranges`` and ``contaminated``.

    An item of fewer words than a window counts as one window; one without words
    matches nothing. Null texts have no words; a null item id reads as empty. Items
    are taken in blocks of bounded size, so any number of them works.
    """
    spark = docs.sparkSession
    named = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.coalesce(item_text, F.lit("")).alias("text"))
    blocks = 1 + (named.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS
    out = docs
    for b in range(blocks):
        block = named.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b).toLocalIterator()
        shared = spark.sparkContext.broadcast(ItemWindows([(r["id"], r["text"]) for r in block]))
        added = f"n_words long, _ranges_{b} array<struct<start:long,end:long>>, _items_{b} array<string>"
        out = with_text_columns(out.select("*", F.col(text).alias("_scanned")), lambda s=shared: s.value.scan, added, "_scanned").drop("_scanned")
    ranges = F.array_sort(F.flatten(F.array(*[f"_ranges_{b}" for b in range(blocks)])))
    hit = F.aggregate(
        "hit_ranges",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
        lambda s, r: F.struct(
            (s["n"] + F.greatest(F.lit(0).cast("long"), r["end"] - F.greatest(r["start"], s["to"]))).alias("n"), F.greatest(s["to"], r["end"]).alias("to")
        ),
        lambda s: s["n"],
    )
    names = F.array_sort(F.array_distinct(F.flatten(F.array(*[f"_items_{b}" for b in range(blocks)]))))
    return (
        out.withColumns({"hit_ranges": ranges, "items": names})
        .withColumn("n_hit", hit)
        .withColumn("contaminated", (F.col("n_hit") > 0) & (ONE_IN * F.col("n_hit") >= F.col("n_words")))
        .drop(*[f"_ranges_{b}" for b in range(blocks)], *[f"_items_{b}" for b in range(blocks)])
    )


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    found = find_contamination(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
