"""Intermediate tables in the shared folder, and joins that send a side only when it is small."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.context import workspace

# A side of a join is sent whole to every executor up to this many bytes.
BROADCAST_BYTES = 32 << 20
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let the jobs run inside delete their shuffle files when they end, not when the driver next collects garbage."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder in the shared storage and read it from there.

    Later steps then start from files that every executor can read, so losing
    an executor never repeats the work before this point.  The shuffle files
    behind the table are deleted once it is written.
    """
    spark = df.sparkSession
    path = workspace(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    with shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_measured(rows: DataFrame, side: DataFrame, on: str | list[str], how: str, size: Column) -> DataFrame:
    """Join ``rows`` with a kept table whose measured size decides the strategy.

    ``size`` gives the bytes of one row of ``side``.  Up to ``BROADCAST_BYTES``
    in all the side is broadcast, so ``rows`` (whole texts) stay where they are
    read; beyond that both sides are shuffled by ``on``.
    """
    total = side.agg(F.sum(size)).first()[0] or 0
    return rows.join(F.broadcast(side) if total <= BROADCAST_BYTES else side, on, how)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``."""
    return join_measured(docs, keep(ids.select("doc_id").distinct(), "dropped-ids"), "doc_id", "left_anti", F.lit(16))


def with_version(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``_version``, which tells apart rows that share a ``key`` but not a ``text``.

    It is 0 where the key occurs once, else a hash of the text.  Null and empty
    texts are alike.
    """
    shared = keep(docs.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key, F.lit(True).alias("_shared")), "shared-ids")
    if shared.isEmpty():
        return docs.withColumn("_version", F.lit(0).cast("long"))
    version = F.when(F.col("_shared"), F.xxhash64(F.coalesce("text", F.lit("")))).otherwise(F.lit(0))
    return join_measured(docs, shared, key, "left", F.lit(24)).withColumn("_version", version).drop("_shared")


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``_version`` and ``text``, once for rows that agree in id and text.  Rows without an id are left out."""
    rows = with_version(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")).select("doc_id", "_version", "text")
    repeated = keep(rows.where("_version <> 0").dropDuplicates(["doc_id", "_version"]), "repeated-rows")
    return rows.where("_version = 0").union(repeated)
