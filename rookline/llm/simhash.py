"""Near-duplicate documents by SimHash.

Fingerprints that differ in few bits agree in most blocks of bits. Distinct
fingerprints are joined on combinations of blocks to find those that have a
possible partner; the distance is then verified without comparing all pairs, and
linked fingerprints are joined into components.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rookline.llm.texts import with_text_columns
from rookline.llm.words import byte_table
from rookline.operators.components import connected_components
from rookline.sources import read_table, stored

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42
WHITE_SPACE = byte_table(b" \t\n\v\f\r")


def simhash(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """64 bits: each is set if it is set in over half the hashes of the text's shingles; 0 without words."""
    joined = b" ".join(text.encode().translate(WHITE_SPACE).split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    spans = zip(starts, ends[shingle - 1 :]) if len(ends) > shingle else [(0, len(joined))]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def block_masks(most: int) -> list[int]:
    """Masks of blocks such that fingerprints within ``most`` bits agree under at least one.

    There are four blocks more than bits that may differ, and a mask covers four: at
    least 36 bits, so that few unrelated fingerprints meet even among billions.
    """
    edges = np.linspace(0, 64, most + 5).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(c)) for c in combinations(blocks, 4)]


def close_links(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``) that differ in ``most`` bits or fewer.

    Not every such pair is listed, but every one is connected through listed
    links. Two fingerprints are that close exactly if some value lies within half
    the distance of both, so those that have a partner in a block are grouped by
    the values around them; a group has a bounded size and links to one member.
    """
    keys = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in block_masks(most)])).alias("mask", "block")
    blocks = stored(prints.select("fingerprint", keys), "blocks")
    shared = stored(blocks.groupBy("mask", "block").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared-blocks")
    partnered = blocks.join(shared, ["mask", "block"], "left_semi").select("fingerprint").distinct()
    near, far = most // 2, most - most // 2
    flips = [(d, _signed(sum(1 << b for b in c))) for d in range(far + 1) for c in combinations(range(64), d)]
    around = partnered.select(
        "fingerprint",
        F.inline(F.array(*[F.struct(F.lit(d).alias("away"), F.col("fingerprint").bitwiseXOR(F.lit(f)).alias("value")) for d, f in flips])),
    )
    groups = around.groupBy("value").agg(
        F.min(F.when(F.col("away") <= near, F.col("fingerprint"))).alias("to"), F.collect_list("fingerprint").alias("members")
    )
    links = groups.where("size(members) > 1").select(F.explode("members").alias("fingerprint"), "to")
    return links.where((F.col("fingerprint") != F.col("to")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("to"))) <= most)).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, most: int = MOST_BITS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its key, ``fingerprint`` (long) and ``component_id``, the smallest key that links of ``most`` bits reach.

    Null and empty texts have fingerprint zero and are linked like any other.
    Null keys are never a component's id unless it has no other.
    """
    found = with_text_columns(
        docs.select(key, text), lambda: lambda texts: [(_signed(simhash(t, shingle)),) for t in texts], "fingerprint long", text, keep=[key]
    )
    found = stored(found, "fingerprints")
    prints = stored(found.groupBy("fingerprint").agg(F.min(key).alias("least")), "distinct-fingerprints")
    linked = connected_components(close_links(prints.select("fingerprint"), most))
    joined = stored(
        prints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
            "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
        ),
        "components",
    )
    smallest = stored(joined.groupBy("component").agg(F.min("least").alias("component_id")), "component-ids")
    named = stored(joined.join(smallest, "component").select("fingerprint", "component_id"), "named-fingerprints")
    return found.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, most: int = MOST_BITS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near-duplicates: of each component, the document with the smallest key stays.

    Of several rows with that key one stays. Rows without a key always stay.

    The keys that stay grow with the documents, so they are never broadcast: texts are
    shuffled once, and rows of one key are told apart where the join has put them.
    """
    groups = near_duplicates(docs, shingle, most, key, text)
    chosen = stored(groups.where(F.col(key) == F.col("component_id")).select(key).distinct(), "kept-documents")
    rows = docs.where(F.col(key).isNotNull()).withColumn("_row", F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    place = F.row_number().over(Window.partitionBy(key).orderBy("_row"))
    kept = rows.join(chosen.hint("merge"), key, "left_semi").withColumn("_place", place).where("_place = 1")
    return kept.select(docs.columns).union(docs.where(F.col(key).isNull()))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
