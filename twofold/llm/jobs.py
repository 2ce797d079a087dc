"""Ready-made jobs over a folder of Parquet tables, one per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.llm.decontamination import leaked_items
from twofold.llm.fill_in_middle import fill_in_middle, original_text
from twofold.llm.language_id import identify_languages, language_profiles, page_evidence
from twofold.llm.line_dedup import apply_bitmaps, repeated_line_bitmaps
from twofold.llm.line_quality import clean_lines
from twofold.llm.main_text import extract_main_text
from twofold.llm.neighbours import nearest_neighbours
from twofold.llm.packing import pack
from twofold.llm.repeated_bytes import remove_spans, repeated_spans
from twofold.llm.simhash import near_duplicates
from twofold.llm.source_terms import source_divergence
from twofold.llm.token_counts import token_counts
from twofold.llm.toxicity import score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the digest of what stays of every document once recurring lines are gone."""
    docs = _table(spark, folder, "documents")
    kept = apply_bitmaps(docs, repeated_line_bitmaps(docs))
    text = F.coalesce("text", F.lit(""))
    return kept.select(
        "doc_id", F.col("n_lines").cast("long").alias("n_lines"), F.col("n_dropped").cast("long").alias("n_dropped"),
        F.sha2(text.cast("binary"), 256).alias("kept_sha256"),
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with how much of each item they cover."""
    return leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of 4096 tokens, one row per piece."""
    return pack(_table(spark, folder, "documents"), size=4096, end_id=2)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts(_table(spark, folder, "documents"), limit=4096)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth embedding, among all others."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once strings of 100 bytes that occur earlier are gone."""
    docs = _table(spark, folder, "documents")
    kept = remove_spans(docs, repeated_spans(docs, length=100))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from its text, its page's markup and address, and its host."""
    docs = _table(spark, folder, "documents")
    return identify_languages(docs, page_evidence(docs, _table(spark, folder, "pages")), language_profiles(docs))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one labelled document in five is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are still prose once lines of menus, notices and stray marks are gone."""
    return clean_lines(_table(spark, folder, "documents")).drop("cleaned")


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    cut = fill_in_middle(_table(spark, folder, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(original_text("output", "form")).alias("restored_sha256"),
    )


def source_wording(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are in their wording, and the terms that set each apart."""
    return source_divergence(_table(spark, folder, "documents"))
