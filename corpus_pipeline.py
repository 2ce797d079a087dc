"""Turn raw documents into packed training sequences.

Each stage takes all documents that the stage before kept.  All but the last
return documents again; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.llm.decontamination import leaked_items
from twofold.llm.language_id import UNKNOWN, identify_languages, language_profiles, page_evidence
from twofold.llm.line_dedup import apply_bitmaps, repeated_line_bitmaps
from twofold.llm.packing import pack
from twofold.llm.simhash import near_duplicates
from twofold.llm.storage import keep, without


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the corpus's languages, or has no words."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    found = identify_languages(docs, page_evidence(docs, pages), language_profiles(docs))
    return without(docs, found.where(F.col("language") == UNKNOWN))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that many documents share, but for one copy of each."""
    kept = apply_bitmaps(docs, repeated_line_bitmaps(docs))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicates(docs, shingle_words=3, max_bits=2)
    return without(docs, groups.where("doc_id <> component_id"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without(docs, leaked_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return pack(docs, size=4096, end_id=2)


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
