"""Jobs showing the join, stacking, resolution and row operators on the partner tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.context import PINNED_CLOCK
from twofold.functions.text import null_tokens
from twofold.operators.joins import inner_join_suffixed as join_suffixed
from twofold.operators.resolve import (
    prefer_source_column as prefer,
    resolve_optional_column as optional,
    resolve_required_column as required,
)
from twofold.operators.rows import conform_to_schema as conform
from twofold.operators.rows import filter_eligible as eligible
from twofold.operators.rows import select_columns as project
from twofold.operators.union import union_by_name as stack
from twofold.plans import layers
from twofold.sources.tables import A_BUSINESS, A_ORDER, B_BUSINESS, B_ORDER, read_table, source_a, source_b


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    a = source_a(spark, folder).select(*A_BUSINESS)
    b = source_b(spark, folder).select(*B_BUSINESS)
    return join_suffixed(a, b, "USER_ID")


def inner_join_suffixed(spark: SparkSession, folder: str) -> DataFrame:
    """Every A row with every B row of equal id (null matches null), shared columns suffixed."""
    return _pairs(spark, folder)


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of both partners stacked by column name; absent columns are null."""
    a = source_a(spark, folder).select(*A_BUSINESS)
    b = source_b(spark, folder).select(*B_BUSINESS)
    return stack(a, b)


def coalesce_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per matched pair, A's NAME, GENDER and DOB unless null or a token, else B's, as written."""
    j = _pairs(spark, folder)
    pick = {c: F.coalesce(null_tokens(f"{c}_SRC_CSV"), F.col(f"{c}_SRC_XLSX")) for c in ("NAME", "GENDER", "DOB")}
    return j.select("USER_ID", *[v.alias(k) for k, v in pick.items()])


def resolve_optional_column(spark: SparkSession, folder: str) -> DataFrame:
    """A field resolved from both sources, from A alone, from B alone, and from neither.

    Missing-value tokens count as null on both sides; other values are unchanged.
    """
    j = _pairs(spark, folder)
    a_only = j.drop("GENDER_SRC_XLSX")
    b_only = j.drop("DOB_SRC_CSV")
    return j.select(
        "USER_ID",
        optional(j, "GENDER").alias("GENDER_BOTH"),
        optional(a_only, "GENDER").alias("GENDER_A_ONLY"),
        optional(b_only, "DOB").alias("DOB_B_ONLY"),
        optional(j, "MISSING").alias("MISSING"),
    )


def resolve_required_column(spark: SparkSession, folder: str) -> DataFrame:
    """NAME from A unless null or a token, else B's as written; EMAIL from B, the only source that has it."""
    j = _pairs(spark, folder)
    return j.select("USER_ID", required(j, "NAME", right_tokens=False).alias("NAME"),
                    required(j, "EMAIL", tokens=False).alias("EMAIL"))


def prefer_source_column(spark: SparkSession, folder: str) -> DataFrame:
    """NAME and CITY from A whenever A has the column, COUNTRY from B; values as written."""
    j = _pairs(spark, folder)
    return j.select("USER_ID", *[prefer(j, c, tokens=False).alias(c) for c in ("NAME", "CITY", "COUNTRY")])


def _resolved(spark: SparkSession, folder: str) -> DataFrame:
    return layers.resolved_pairs(source_a(spark, folder), source_b(spark, folder), PINNED_CLOCK,
                                 a_order=A_ORDER, b_order=B_ORDER)


def filter_eligible(spark: SparkSession, folder: str) -> DataFrame:
    """USER_ID and AGE of the matched pairs strictly older than 18."""
    return eligible(_resolved(spark, folder)).select("USER_ID", "AGE")


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The seven FINAL columns, in order, from the resolved and filtered pairs."""
    r = eligible(_resolved(spark, folder)).withColumn("LOAD_TIMESTAMP", PINNED_CLOCK.load_ts_col())
    return project(r, layers.FINAL_COLUMNS)


def audit_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Per layer of one run: rows, distinct load stamps (always 1) and the stamp."""
    raw = layers.raw_layer(source_a(spark, folder), source_b(spark, folder), PINNED_CLOCK,
                           a_order=A_ORDER, b_order=B_ORDER)
    final = layers.final_layer(source_a(spark, folder), source_b(spark, folder), PINNED_CLOCK,
                               a_order=A_ORDER, b_order=B_ORDER)

    def stats(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.lit(name).alias("layer"), F.count(F.lit(1)).alias("rows"),
                      F.countDistinct("LOAD_TIMESTAMP").alias("distinct_stamps"),
                      F.max("LOAD_TIMESTAMP").alias("stamp"))
    return stats(raw, "RAW").unionByName(stats(final, "FINAL"))


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of partner A, partner B, RAW and FINAL in one run."""
    a, b = source_a(spark, folder), source_b(spark, folder)
    raw = layers.raw_layer(a, b, PINNED_CLOCK, a_order=A_ORDER, b_order=B_ORDER)
    final = layers.final_layer(a, b, PINNED_CLOCK, a_order=A_ORDER, b_order=B_ORDER)
    parts = [(n, df) for n, df in (("A", a), ("B", b), ("RAW", raw), ("FINAL", final))]
    out = None
    for name, df in parts:
        p = df.agg(F.lit(name).alias("layer"), F.count(F.lit(1)).alias("rows"))
        out = p if out is None else out.unionByName(p)
    return out


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded final target fitted to the RAW target schema by column name."""
    return conform(read_table(spark, folder, "final_users_current"), layers.RAW_SCHEMA)
