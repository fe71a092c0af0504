"""From raw documents to token ids, in stages that each read what the last one kept.

``run(spark, tables)`` applies all stages to the table ``documents``. Every stage
writes its documents as Parquet to the shared folder, and the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm import bpe, decontamination, languages, secrets, simhash
from rookline.sources import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Label each document with its predicted language; drop those without a letter."""
    model = languages.fit_languages(docs)
    found = languages.identify(docs, model).where(F.col("lang_pred") != languages.UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    return simhash.one_per_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which a twentieth or more quotes benchmark items."""
    found = decontamination.find_contamination(docs, read_table(spark, tables, "benchmark"))
    return found.where(~F.col("contaminated")).select(docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets in the texts by a mask and count the characters anew."""
    done = secrets.mask_secrets(docs)
    return done.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_texts(docs, bpe.rank_file()).select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret masking", mask_credentials),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
