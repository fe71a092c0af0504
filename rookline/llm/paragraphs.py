"""Near-duplicate paragraphs by MinHash banding.

A paragraph is a long line of text, or consecutive shorter lines up to a blank one, as
in text that is wrapped at a fixed width. Its five-word shingles are hashed to
``BANDS`` bands of ``ROWS`` minima each. Paragraphs that agree in a band share a bucket.
Each is compared with two representatives of its buckets, by the exact Jaccard
likeness of their shingles; a further round draws other representatives. Members that
are still not connected are compared where their differences from a representative agree.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookline.llm.texts import join_by_size, with_text_columns
from rookline.llm.words import Words, byte_table, mixed, split_words, window_hashes
from rookline.operators.components import connected_components
from rookline.sources import stored

SHINGLE_WORDS = 5
LIKENESS = 0.8
#: Of pairs with a likeness of 0.8, 99.5% agree in at least one of 10 bands of 4 minima.
BANDS, ROWS = 10, 4
#: Shorter paragraphs, such as headings and notices, are not compared.
LEAST_WORDS = 40
#: Times that new representatives are drawn for buckets whose members are not all connected.
REPRESENTATIVES = [random.Random(70 + i).getrandbits(63) for i in range(2)]

TABLE = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
FACTORS = np.array([random.Random(7 + i).getrandbits(64) | 1 for i in range(BANDS * ROWS)], np.uint64)


class Paragraphs:
    """The paragraphs of at least ``least`` words in some texts, with the hashes of their shingles."""

    def __init__(self, texts: list[str], least: int = LEAST_WORDS):
        least = max(least, SHINGLE_WORDS)
        lines = [text.split("\n") for text in texts]
        words: Words = split_words([line for text in lines for line in text], TABLE)
        in_line = np.diff(words.first)[: sum(map(len, lines))]
        text_starts = np.concatenate([[0], np.cumsum([len(x) for x in lines])])
        # A paragraph begins with a text, at and after a long line, and after a blank one.
        begins_here = np.concatenate([[True], (in_line[1:] >= least) | (in_line[:-1] >= least) | (in_line[:-1] == 0)])[: len(in_line)]
        begins_here[text_starts[:-1]] = True
        heads = np.flatnonzero(begins_here)
        begins = words.first[heads]
        lengths = np.add.reduceat(in_line, heads) if len(heads) else in_line
        long = np.flatnonzero(lengths >= least)
        of_text = np.searchsorted(text_starts, heads[long], "right") - 1
        #: Per text, the range of its paragraphs.
        self.bounds = np.searchsorted(of_text, np.arange(len(texts) + 1))
        self.starts = begins[long] - words.first[text_starts[of_text]]
        self.ends = self.starts + lengths[long]
        counts = lengths[long] - SHINGLE_WORDS + 1
        self.first = np.concatenate([[0], np.cumsum(counts)])
        inside = np.repeat(begins[long] - self.first[:-1], counts) + np.arange(self.first[-1])
        self.shingles = window_hashes(words.hashes(), SHINGLE_WORDS)[inside] if len(long) else np.zeros(0, np.uint64)

    def names(self) -> np.ndarray:
        """A hash per paragraph; those with equal shingles share it."""
        return np.add.reduceat(mixed(self.shingles), self.first[:-1]) if len(self.starts) else self.shingles

    def buckets(self) -> np.ndarray:
        """One row per paragraph, one column per band."""
        out = np.zeros((len(self.starts), BANDS), np.uint64)
        for i, factor in enumerate(FACTORS if len(self.starts) else []):
            lowest = np.minimum.reduceat(mixed(self.shingles * factor), self.first[:-1])
            out[:, i // ROWS] = mixed(out[:, i // ROWS] * np.uint64(31) + lowest + np.uint64(i))
        return out

    def per_text(self, *columns: list) -> list[tuple]:
        return [tuple(c[a:b] for c in columns) for a, b in zip(self.bounds, self.bounds[1:])]


def banded(texts: list[str]) -> list[tuple]:
    found = Paragraphs(texts)
    return found.per_text(found.names().view(np.int64).tolist(), found.starts.tolist(), found.ends.tolist(), found.buckets().view(np.int64).tolist())


def shingled(texts: list[str], wanted: list[list[int]]) -> list[tuple[list[int], list[list[int]]]]:
    """Per text: those of its ``wanted`` paragraphs that stand in it, and the distinct shingles of each."""
    found, out = Paragraphs(texts), []
    names = found.names().view(np.int64).tolist()
    for a, b, sought in zip(found.bounds, found.bounds[1:], wanted):
        places = {name: i for i, name in enumerate(names[a:b], a)}
        here = [name for name in sought if name in places]
        ranges = [found.first[places[name] : places[name] + 2] for name in here]
        out.append((here, [np.unique(found.shingles[low:high]).view(np.int64).tolist() for low, high in ranges]))
    return out


def alike(pairs: DataFrame, sets: DataFrame, likeness: float) -> DataFrame:
    """Those of the pairs (``paragraph``, ``leader``) whose shingles have at least that Jaccard likeness."""
    other = sets.select(F.col("paragraph").alias("leader"), F.col("shingles").alias("theirs"))
    common = F.size(F.array_intersect("shingles", "theirs"))
    close = common >= likeness * (F.size("shingles") + F.size("theirs") - common)
    return pairs.join(sets, "paragraph").join(other, "leader").where(close).select("paragraph", "leader")


def possible_pairs(rest: DataFrame, sets: DataFrame, likeness: float) -> DataFrame:
    """Pairs (``paragraph``, ``leader``) that can be alike, of those in ``rest`` with one representative ``a``.

    ``rest`` also has ``known``, the component found so far; pairs within one are left out.
    Each set is described by its differences from the representative's: what only one of the
    two has. Two sets that are alike have a difference in common, unless both are alike to the
    representative and so connected. If all differences are sorted by one order, those before the
    first common one set the two sets apart, and their number is bounded by the likeness. The
    rarest come first, so few paragraphs meet, even if all are edits of one text.
    """
    first = sets.select(F.col("paragraph").alias("a"), F.col("shingles").alias("theirs"))
    differences = F.concat(F.array_except("shingles", "theirs"), F.array_except("theirs", "shingles"))
    each = rest.join(sets, "paragraph").join(first, "a").select("a", "paragraph", "known", F.size("shingles").alias("size"), differences.alias("differences"))
    each = each.select("a", "paragraph", "known", "size", F.size("differences").alias("all"), F.explode("differences").alias("difference"))
    each = stored(each.withColumn("difference", F.xxhash64("a", "difference")), "differences")
    groups = each.groupBy("difference").agg(F.min("known").alias("least"), F.max("known").alias("most"), F.count(F.lit(1)).alias("n"))
    groups = stored(groups.where("least != most").select("difference", "n"), "shared-differences")
    shared = F.array_sort(F.collect_list(F.struct("n", "difference")))  # bounded by the lengths of two paragraphs
    placed = join_by_size(each, groups, "difference").groupBy("a", "paragraph", "known", "size", "all").agg(shared.alias("shared"))
    placed = placed.select("paragraph", "known", "size", (F.col("all") - F.size("shared")).alias("apart"), F.posexplode("shared.difference").alias("at", "difference"))
    placed = placed.select("difference", "paragraph", "known", "size", (F.col("apart") + F.col("at")).alias("before"))
    placed = stored(placed.where(F.col("before") <= (1 / likeness - 1) * F.col("size") + 1e-6), "rarest-differences")
    other = placed.select("difference", *[F.col(c).alias(f"other_{c}") for c in ("paragraph", "known", "size", "before")])
    near = F.col("before") + F.col("other_before") <= (1 - likeness) / (1 + likeness) * (F.col("size") + F.col("other_size")) + 1e-6
    met = placed.join(other.hint("merge"), "difference").where(near & (F.col("known") < F.col("other_known")))
    return met.select("paragraph", F.col("other_paragraph").alias("leader")).distinct()


def unconnected(members: DataFrame, *more: Column) -> DataFrame:
    """Members of buckets that hold several components (``known``), with ``more`` aggregates of their bucket."""
    groups = members.groupBy("bucket").agg(*more, F.min("known").alias("least"), F.max("known").alias("most"), F.count(F.lit(1)).alias("n"))
    groups = stored(groups.where("least != most").drop("least", "most"), "unconnected-buckets")
    return stored(join_by_size(members, groups, "bucket").drop("n"), "unconnected")


def connected_paragraphs(members: DataFrame, sets: DataFrame, likeness: float = LIKENESS) -> DataFrame:
    """Component of every paragraph that is close to another one in a bucket (``node``, ``component``).

    ``members`` has ``bucket`` and ``paragraph``, ``sets`` has ``paragraph`` and its
    distinct ``shingles``. In each round the first and the last member of a bucket, in an
    order drawn for the round, represent it, and all others are compared with them. So
    comparisons grow with the members, not with the pairs of a bucket. As all buckets
    use one order, a group of near copies mostly has the same representatives in all of
    them. Members that are known to be connected are not compared again, nor are former
    representatives. What the rounds leave unconnected in a bucket is compared through
    ``possible_pairs``, so no close pair of a bucket is missed.
    """
    left = members.select("bucket", "paragraph", F.col("paragraph").alias("known"))
    links = members.select("paragraph", F.col("paragraph").alias("leader")).where("false")
    for draw in REPRESENTATIVES:
        place = F.col("paragraph").bitwiseXOR(F.lit(draw))
        left = unconnected(left, F.min(place).bitwiseXOR(F.lit(draw)).alias("a"), F.max(place).bitwiseXOR(F.lit(draw)).alias("b"))
        if left.isEmpty():
            return connected_components(links)
        pairs = left.select("paragraph", F.explode(F.array("a", "b")).alias("leader")).where("leader != paragraph").distinct()
        links = links.union(stored(alike(pairs, sets, likeness), "close-paragraphs"))
        labels = stored(connected_components(links).select(F.col("node").alias("paragraph"), F.col("component").alias("label")), "known")
        left = left.where("paragraph != a and paragraph != b").join(labels, "paragraph", "left")
        left = left.select("bucket", "paragraph", F.coalesce("label", "paragraph").alias("known"), F.col("a").alias("compared"))
    rest = stored(unconnected(left).select(F.col("compared").alias("a"), "paragraph", "known").distinct(), "rest")
    if not rest.isEmpty():
        links = links.union(stored(alike(possible_pairs(rest, sets, likeness), sets, likeness), "close-paragraphs"))
    return connected_components(links)


def possible_repeats(docs: DataFrame, key: str = "key", text: str = "text") -> tuple[DataFrame, DataFrame, DataFrame]:
    """What banding alone tells of the paragraphs in ``docs``.

    Returns all paragraphs (``key``, ``paragraph``, ``start``, ``end``), the members of shared
    buckets (``bucket``, ``paragraph``), and for each member one document to read it from
    (``paragraph``, ``key``).
    """
    found = with_text_columns(
        docs, lambda: banded, "names array<long>, starts array<int>, ends array<int>, buckets array<array<long>>", text, keep=[key]
    )
    rows = F.inline(F.arrays_zip(F.col("names").alias("paragraph"), F.col("starts").alias("start"), F.col("ends").alias("end"), "buckets"))
    found = stored(found.select(F.col(key).alias("key"), rows), "paragraphs")
    # Exact copies share everything, so each paragraph is banded once, however often it stands anywhere.
    bands = [F.first(F.col("buckets")[i]).alias(f"band{i}") for i in range(BANDS)]
    once = stored(found.groupBy("paragraph").agg(F.min("key").alias("key"), *bands), "distinct-paragraphs")
    spread = once.select("paragraph", F.explode(F.array(*[f"band{i}" for i in range(BANDS)])).alias("bucket"))
    shared = stored(spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-buckets")
    members = stored(join_by_size(spread, shared, "bucket").drop("n"), "bucket-members")
    named = stored(members.select("paragraph").distinct().join(once.select("paragraph", "key"), "paragraph"), "candidate-paragraphs")
    return found.drop("buckets"), members, named


def repeats_among(found: DataFrame, members: DataFrame, sets: DataFrame) -> DataFrame:
    """``near_paragraphs`` from the results of ``possible_repeats`` and the ``shingles`` of each member ``paragraph``."""
    sets = stored(sets.dropDuplicates(["paragraph"]), "shingles")
    labels = connected_paragraphs(members, sets)
    placed = found.join(labels.withColumnRenamed("node", "paragraph"), "paragraph", "left")
    placed = stored(placed.select("key", "start", "end", F.coalesce("component", "paragraph").alias("paragraph")), "placed-paragraphs")
    firsts = placed.groupBy("paragraph").agg(F.min("key").alias("first"), F.max("key").alias("last"), F.count(F.lit(1)).alias("n"))
    firsts = stored(firsts.where("first != last").drop("last"), "first-documents")
    return join_by_size(placed, firsts, "paragraph").select("key", "first", "start", "end")


def near_paragraphs(docs: DataFrame, key: str = "key", text: str = "text") -> DataFrame:
    """Paragraphs that also stand, equal or nearly so, in another document.

    Returns ``key``, the paragraph's word positions ``start`` and ``end`` (exclusive),
    and ``first``, the smallest key of a document with a paragraph of its component.
    """
    found, members, named = possible_repeats(docs, key, text)
    wanted = named.groupBy(F.col("key").alias(key)).agg(F.collect_list("paragraph").alias("wanted"))  # bounded by a document's length
    texts = docs.join(wanted.hint("merge"), key)  # grows with the documents, so it is never broadcast
    sets = with_text_columns(texts, lambda: shingled, "paragraph array<long>, shingles array<array<long>>", text, keep=["wanted"], beside="wanted")
    return repeats_among(found, members, sets.select(F.inline(F.arrays_zip("paragraph", "shingles"))))
