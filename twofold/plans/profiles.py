"""Profiles and censuses of the partner sources, to review the cleaning rules.

Every report pre-aggregates on the smallest useful key before any wider
grouping, so repeated values and hot user ids collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from twofold.functions.dates import date_shape, parse_date_lenient
from twofold.functions.text import (
    GENDER_CODES,
    GENDER_DEFAULT,
    MISSING_TOKENS,
    is_missing,
    normalize_token,
    recode_with_default,
    standardize_gender,
)


def _exploded(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn one aggregated row into one row per struct."""
    return agg_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def gender_values(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct raw gender values of both sources (null included) with their row counts."""
    return (a.select("GENDER").unionByName(b.select("GENDER"))
            .groupBy("GENDER").agg(F.count(F.lit(1)).alias("rows")))


def standardize_gender_table(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row per distinct gender spelling: its code and how many rows carry it."""
    g = gender_values(a, b)
    return g.select(F.col("GENDER").alias("gender"), standardize_gender("GENDER").alias("code"), "rows")


def normalize_token_table(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row per distinct gender spelling with its comparison token."""
    g = gender_values(a, b)
    return g.select(F.col("GENDER").alias("gender"), normalize_token("GENDER").alias("token"))


def recode_table(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row per distinct gender token with its code (default ``O``)."""
    tokens = gender_values(a, b).select(normalize_token("GENDER").alias("token")).distinct()
    return tokens.select("token", recode_with_default("token", GENDER_CODES, GENDER_DEFAULT).alias("code"))


def gender_spelling_census(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per source and code: rows, distinct raw spellings, and rows with a null gender."""
    per_value = (a.select(F.lit("A").alias("source"), "GENDER")
                 .unionByName(b.select(F.lit("B").alias("source"), "GENDER"))
                 .groupBy("source", "GENDER").agg(F.count(F.lit(1)).alias("n")))
    return (per_value.withColumn("code", standardize_gender("GENDER"))
            .groupBy("source", "code")
            .agg(F.sum("n").alias("rows"), F.count("GENDER").alias("spellings"),
                 F.coalesce(F.sum(F.when(F.col("GENDER").isNull(), F.col("n"))), F.lit(0)).alias("null_rows")))


def date_format_census(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per source and date shape: rows, and rows whose digits form a real date."""
    per_value = (a.select(F.lit("A").alias("source"), "DOB")
                 .unionByName(b.select(F.lit("B").alias("source"), "DOB"))
                 .groupBy("source", "DOB").agg(F.count(F.lit(1)).alias("n")))
    shape, valid = date_shape(F.col("DOB"))
    return (per_value.select("source", shape.alias("shape"), valid.alias("valid"), "n")
            .groupBy("source", "shape")
            .agg(F.sum("n").alias("rows"),
                 F.coalesce(F.sum(F.when(F.col("valid"), F.col("n"))), F.lit(0)).cast("bigint").alias("valid")))


TEXT_COLUMNS_A = ("NAME", "GENDER", "DOB", "CITY")
TEXT_COLUMNS_B = ("NAME", "GENDER", "DOB", "EMAIL", "COUNTRY")


def _validation(df: DataFrame, source: str, text_cols: tuple[str, ...]) -> DataFrame:
    tokens = sum((F.coalesce(F.col(c).isin(*MISSING_TOKENS).cast("int"), F.lit(0))
                  for c in text_cols), F.lit(0))
    bad_dob = (~is_missing("DOB") & parse_date_lenient("DOB").isNull()).cast("int")
    unknown = (standardize_gender("GENDER") == "O").cast("int")
    per_key = (df.groupBy("USER_ID")
               .agg(F.count(F.lit(1)).alias("n"), F.sum(tokens).alias("tok"),
                    F.sum(bad_dob).alias("bad"), F.sum(unknown).alias("unk")))
    return per_key.agg(
        F.lit(source).alias("source"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("USER_ID").isNull(), F.col("n"))), F.lit(0)).alias("null_user_id"),
        F.coalesce(F.sum(F.when(F.col("USER_ID").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("repeated_key_rows"),
        F.coalesce(F.sum("tok"), F.lit(0)).alias("token_cells"),
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad_dob"),
        F.coalesce(F.sum("unk"), F.lit(0)).alias("unknown_gender"),
    )


def source_validation_report(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row per source: row count, null and repeated keys, token cells, unusable
    dates and unknown genders.  One grouping by user id per source, combined map-side."""
    return _validation(a, "A", TEXT_COLUMNS_A).unionByName(_validation(b, "B", TEXT_COLUMNS_B))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, exact distinct non-null values, and text lengths."""
    out = None
    for tname, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for f in df.schema.fields:
            c = F.col(f.name)
            aggs += [F.count(c).alias(f"{f.name}__n"), F.countDistinct(c).alias(f"{f.name}__d")]
            if isinstance(f.dataType, StringType):
                aggs += [F.min(F.length(c)).alias(f"{f.name}__min"), F.max(F.length(c)).alias(f"{f.name}__max")]
        row = df.agg(*aggs)
        structs = []
        for f in df.schema.fields:
            is_text = isinstance(f.dataType, StringType)
            structs.append(F.struct(
                F.lit(tname).alias("table_name"), F.lit(f.name).alias("column_name"),
                F.col("__rows").alias("rows"), (F.col("__rows") - F.col(f"{f.name}__n")).alias("nulls"),
                F.col(f"{f.name}__d").cast("bigint").alias("distinct_values"),
                (F.col(f"{f.name}__min") if is_text else F.lit(None)).cast("int").alias("min_length"),
                (F.col(f"{f.name}__max") if is_text else F.lit(None)).cast("int").alias("max_length"),
            ))
        part = _exploded(row, structs)
        out = part if out is None else out.unionByName(part)
    return out
