"""Exact duplicates by sorting whole texts.

Splitters sampled from the texts cut them into ranges, one for each task. Sorting a
range puts equal texts next to each other, where they are compared in full. Only
built-in functions are used, so texts never leave the JVM and sorts spill to disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookline.sources import read_table, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Characters of a text that splitters compare; a hash of the whole text parts those that begin alike.
HEAD_CHARS = 32
#: Copies of one text are sorted in pieces of at least this many rows ...
LEAST_PIECE = 1_000
#: ... or of this fraction of all rows, so that the list of texts in pieces stays this short.
MOST_SPLIT = 100_000


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least_piece: int = LEAST_PIECE) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are after ``normalised``, so null, empty and blank-free
    empty texts form one group. Of equal texts the row with the smallest key stays
    (``keep_id``), and of several rows with that key only one. Null keys come last:
    such a row stays only if its whole group has none. Other columns are not read.

    A text with very many copies would fill one task. Its rows are therefore dealt
    over pieces by their keys, and only the outcome of each piece is put together.
    """
    rows = docs.select(F.col(key).alias("key"), normalised(F.col(text)).alias("text")).withColumn("name", F.xxhash64("text"))
    piece = max(least_piece, docs.count() // MOST_SPLIT)
    large = rows.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > piece)
    pieces = large.select("name", F.ceil(F.col("n") / piece).alias("pieces"))  # at most MOST_SPLIT rows
    dealt = rows.join(F.broadcast(pieces), "name", "left").select(
        "key",
        "text",
        "name",
        F.left("text", F.lit(HEAD_CHARS)).alias("head"),
        F.coalesce("pieces", F.lit(1)).alias("pieces"),
        F.coalesce(F.pmod(F.xxhash64("key"), "pieces"), F.lit(0)).alias("piece"),
    )
    # The ranges keep equal texts of a piece together, so the window sorts and compares in place.
    equal = Window.partitionBy("head", "name", "piece", "text").orderBy(F.col("key").asc_nulls_last())
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    judged = stored(
        dealt.repartitionByRange("head", "name", "piece").select(
            "key",
            F.sha2("text", 256).alias("text_sha256"),
            F.min("key").over(whole).alias("least"),
            F.count(F.lit(1)).over(whole).alias("n"),
            (F.row_number().over(equal) == 1).alias("first"),
            "pieces",
        ),
        "sorted-texts",
    )
    split = judged.where("pieces > 1 and first").groupBy("text_sha256").agg(F.min("least").alias("_least"), F.sum("n").alias("_n"))
    keep_id = F.coalesce("_least", "least")
    return judged.join(F.broadcast(split), "text_sha256", "left").select(  # at most MOST_SPLIT rows again
        F.col("key").alias(key),
        keep_id.alias("keep_id"),
        F.coalesce("_n", "n").alias("group_size"),
        (F.col("first") & F.col("key").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another one's text, and which of them stays."""
    return exact_duplicates(read_table(spark, root, "documents"))
