"""Partner extracts stored as Parquet tables in one folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twofold.operators.headers import normalize_headers

A_BUSINESS = ("USER_ID", "NAME", "GENDER", "DOB", "CITY")
B_BUSINESS = ("USER_ID", "NAME", "GENDER", "DOB", "EMAIL", "COUNTRY")
A_ORDER = ("SOURCE_FILE", "LINE_NO")
B_ORDER = ("SOURCE_FILE", "ROW_NO")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet``, read lazily so scans prune columns and push filters."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Give a table read in fewer splits than the cluster has cores one
    partition per core, so its row-wise cleaning runs in parallel.

    Large inputs already arrive in many splits and pass through unchanged;
    only a table stored as a few big row groups pays one round-robin shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def partner_a(spark: SparkSession, folder: str) -> DataFrame:
    """Partner A's extract with normalised (upper-case) headers."""
    return normalize_headers(read_table(spark, folder, "partner_a_users"))


def partner_b(spark: SparkSession, folder: str) -> DataFrame:
    """Partner B's extract with normalised (upper-case) headers."""
    return normalize_headers(read_table(spark, folder, "partner_b_users"))


def source_a(spark: SparkSession, folder: str) -> DataFrame:
    """Partner A's business columns plus its row position (file, line)."""
    return spread(partner_a(spark, folder).select(*A_BUSINESS, *A_ORDER))


def source_b(spark: SparkSession, folder: str) -> DataFrame:
    """Partner B's business columns plus its row position (file, sheet row)."""
    return spread(partner_b(spark, folder).select(*B_BUSINESS, *B_ORDER))
