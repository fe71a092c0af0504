"""Passages that repeat across documents, as whole paragraphs or inside them.

Paragraphs that are equal or nearly so are found by MinHash banding (see
``paragraphs``). A passage inside otherwise different paragraphs leaves these too
unlike for that, so runs of words are compared as well. Every run of ``SPAN`` words is hashed, and of every ``STEP`` consecutive runs the
one with the smallest hash is kept. The choice depends on the words alone, so two
documents that share ``SPAN + STEP - 1`` words in a row have kept a run in common.
At the edges of what is shared, all runs are compared, so that a passage is found to its last word.
Runs are compared by equality, so no group of copies is ever expanded into pairs.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm.paragraphs import TABLE, possible_repeats, repeats_among, shingled
from rookline.llm.texts import join_by_size, with_text_columns
from rookline.llm.words import split_words, window_hashes
from rookline.operators.components import connected_components
from rookline.sources import read_table, stored

SPAN = 40
#: With SPAN, every repeat of 50 words or more is found.
STEP = 11

WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
NONE = np.uint64(2**64 - 1)


def chosen_runs(texts: list[str], span: int = SPAN, step: int = STEP) -> list[tuple[list[int], list[int]]]:
    """Per text: hashes (signed) and first words of its chosen runs."""
    words = split_words(texts, TABLE)
    rolled = window_hashes(words.hashes(), span)
    within = np.repeat(words.first[1:], np.diff(words.first))[: len(rolled)] >= np.arange(len(rolled)) + span
    rolled = np.where(within, rolled, NONE)
    padded = np.concatenate([np.full(step - 1, NONE), rolled, np.full(step - 1, NONE)])
    # lowest[i] is the smallest hash of the step runs that end with run i.
    lowest = padded[: len(rolled) + step - 1].copy()
    for j in range(1, step):
        np.minimum(lowest, padded[j : j + len(lowest)], out=lowest)
    picked = np.zeros(len(rolled), bool)
    for j in range(step):
        picked |= lowest[j : j + len(rolled)] == rolled
    at = np.flatnonzero(picked & within)
    hashes, bounds = rolled[at].view(np.int64), np.searchsorted(at, words.first)
    return [(hashes[a:b].tolist(), (at[a:b] - first).tolist()) for a, b, first in zip(bounds, bounds[1:], words.first)]


def runs_at_edges(texts: list[str], hits: list[list[dict]], span: int, step: int) -> list[tuple[list[int], list[int]]]:
    """Per text: hashes (signed) and first words of the runs next to an edge of a shared passage.

    ``hits`` are its shared runs (``start``) and in how many places each stands (``n``). An
    edge lies where that number changes, or where the next shared run is further off than ``step``.
    """
    words = split_words(texts, TABLE)
    rolled = window_hashes(words.hashes(), span).view(np.int64)
    out = []
    for first, end, found in zip(words.first, words.first[1:], hits):
        at, n = np.array(sorted((h["start"], h["n"]) for h in found)).T
        edge = np.concatenate([[True], (np.diff(n) != 0) | (np.diff(at) > step), [True]])
        near = np.unique(np.concatenate([np.subtract.outer(at[edge[:-1]], np.arange(step)).ravel(), np.add.outer(at[edge[1:]], np.arange(step)).ravel()]))
        near = near[(near >= 0) & (near <= end - first - span)]
        out.append((rolled[near + first].tolist(), near.tolist()))
    return out


def looked_up(texts: list[str], sought: list[dict], span: int, step: int) -> list[tuple]:
    """Per text: ``runs_at_edges`` of its ``hits``, and ``shingled`` for its ``paragraphs``."""
    out: list[tuple] = [()] * len(texts)
    for name, look in (("hits", lambda some, hits: runs_at_edges(some, hits, span, step)), ("paragraphs", shingled)):
        at = [i for i, x in enumerate(sought) if x[name]]
        made = dict(zip(at, look([texts[i] for i in at], [sought[i][name] for i in at]) if at else []))
        out = [x + made.get(i, ([], [])) for i, x in enumerate(out)]
    return out


def shared_runs(runs: DataFrame) -> DataFrame:
    """Runs (``key``, ``hashes``, ``starts``) that stand in several documents, with the ``first`` of these."""
    groups = runs.groupBy("hashes").agg(F.min("key").alias("first"), F.max("key").alias("last"), F.count(F.lit(1)).alias("n"))
    return join_by_size(runs, stored(groups.where("first != last").drop("last"), "shared-runs"), "hashes").withColumnRenamed("starts", "start")


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", span: int = SPAN, step: int = STEP) -> DataFrame:
    """Per document: ``component_id``, ``n_repeated`` and ``repeats``.

    ``repeats`` are merged ranges of word positions that also stand in a document
    with a smaller key: what to remove so that one copy stays. ``component_id`` is
    the smallest key that shared passages reach, the document's own if it shares
    none. Near-duplicate paragraphs count as shared passages. Null or short texts share nothing; nor do rows with a null key. Rows of
    one key count as one document.
    """
    whole = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    runs = with_text_columns(
        whole,
        lambda: lambda texts: chosen_runs(texts, span, step),
        "hashes array<long>, starts array<int>",
        keep=["key"],
    )
    runs = stored(runs.select("key", F.inline(F.arrays_zip("hashes", "starts"))), "runs")
    inside = stored(shared_runs(runs), "hits-of-runs")
    found, members, candidates = possible_repeats(whole)
    # Moving whole texts costs the most disk, so one join brings each text all that is to be looked up in it.
    sought = inside.select("key", F.struct("start", "n").alias("hit")).unionByName(candidates, allowMissingColumns=True)
    sought = sought.groupBy("key").agg(F.struct(F.collect_set("hit").alias("hits"), F.collect_set("paragraph").alias("paragraphs")).alias("sought"))  # bounded by a document's length
    again = with_text_columns(
        whole.join(sought.hint("merge"), "key"),  # grows with the documents, so it is never broadcast
        lambda: lambda texts, sought: looked_up(texts, sought, span, step),
        "hashes array<long>, starts array<int>, paragraph array<long>, shingles array<array<long>>",
        keep=["key", "sought"],
        beside="sought",
    )
    again = stored(again.drop("sought"), "looked-up")
    more = shared_runs(again.select("key", F.inline(F.arrays_zip("hashes", "starts"))))
    inside = inside.union(more.select(inside.columns)).select("key", "first", "start", (F.col("start") + span).alias("end"))
    near = repeats_among(found, members, again.select(F.inline(F.arrays_zip("paragraph", "shingles"))))
    hits = stored(near.union(inside), "hits")
    groups = connected_components(hits.select("key", "first").distinct())
    spans = F.array_sort(F.collect_set(F.struct("start", "end")))  # bounded by a document's length
    later = hits.where("key != first").groupBy("key").agg(spans.alias("spans"))
    merged = F.expr("""
        aggregate(spans, cast(array() as array<struct<start:int,end:int>>), (out, s) ->
            case when size(out) > 0 and s.start <= out[size(out) - 1].end
            then concat(slice(out, 1, size(out) - 1), array(struct(out[size(out) - 1].start as start, greatest(out[size(out) - 1].end, s.end) as end)))
            else concat(out, array(s)) end)""")
    found = groups.withColumnRenamed("node", "key").join(later.select("key", merged.alias("repeats")), "key", "left")
    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")
    return (
        docs.select(F.col(key).cast("long").alias("key"))
        .join(stored(found, "found"), "key", "left")
        .select(F.col("key").alias(key), F.coalesce("component", "key").alias("component_id"), F.coalesce("repeats", none).alias("repeats"))
        .withColumn("n_repeated", F.aggregate("repeats", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]))
    )


def cut_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """The text without the words in these ranges, and what stands between them."""
    if not ranges:
        return text
    words = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    for a, b in ranges:
        out.append(text[at : words[a][0]])
        at = words[b - 1][1]
    return "".join(out) + text[at:]


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Which documents share passages of 50 words or more, and which words repeat an earlier document."""
    return repeated_passages(read_table(spark, root, "documents"))
