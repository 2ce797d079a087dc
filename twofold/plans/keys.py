"""User-id level views of the partner sources: overlap, duplicates, latest records.

All of them aggregate to one row per (source, user id) before joining, so a
hot id such as a shared walk-in account costs one row, not a skewed task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.functions.dates import parse_date_lenient
from twofold.functions.text import null_tokens, standardize_gender


def key_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row per user id (null included) with its row counts in A and B (0 when absent)."""
    ka = a.groupBy("USER_ID").agg(F.count(F.lit(1)).alias("a_rows"))
    kb = b.groupBy("USER_ID").agg(F.count(F.lit(1)).alias("b_rows"))
    return (ka.join(kb, ka["USER_ID"].eqNullSafe(kb["USER_ID"]), "full_outer")
            .select(F.coalesce(ka["USER_ID"], kb["USER_ID"]).alias("user_id"),
                    F.coalesce("a_rows", F.lit(0)).alias("a_rows"),
                    F.coalesce("b_rows", F.lit(0)).alias("b_rows")))


def _category() -> F.Column:
    return (F.when(F.col("user_id").isNull(), F.lit("null_key"))
            .when((F.col("a_rows") > 0) & (F.col("b_rows") > 0), F.lit("both"))
            .when(F.col("a_rows") > 0, F.lit("a_only")).otherwise(F.lit("b_only")))


def key_overlap_summary(a: DataFrame, b: DataFrame) -> DataFrame:
    """Ids in A only, B only, both, and the null-key rows; every category is output."""
    k = key_rows(a, b).withColumn("category", _category())
    aggs = []
    for cat in ("a_only", "b_only", "both", "null_key"):
        hit = F.col("category") == cat
        aggs += [
            F.sum(F.when(hit & F.col("user_id").isNotNull(), 1).otherwise(0)).alias(f"{cat}__u"),
            F.sum(F.when(hit, F.col("a_rows")).otherwise(0)).alias(f"{cat}__a"),
            F.sum(F.when(hit, F.col("b_rows")).otherwise(0)).alias(f"{cat}__b"),
        ]
    row = k.agg(*aggs).fillna(0)  # without any rows the sums are null
    structs = [F.struct(F.lit(cat).alias("category"), F.col(f"{cat}__u").cast("bigint").alias("users"),
                        F.col(f"{cat}__a").cast("bigint").alias("a_rows"),
                        F.col(f"{cat}__b").cast("bigint").alias("b_rows"))
               for cat in ("a_only", "b_only", "both", "null_key")]
    return row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def unmatched_users(a: DataFrame, b: DataFrame) -> DataFrame:
    """Non-null ids known to exactly one partner, with their row count there."""
    k = key_rows(a, b).where(F.col("user_id").isNotNull() & ((F.col("a_rows") == 0) | (F.col("b_rows") == 0)))
    return k.select("user_id",
                    F.when(F.col("a_rows") > 0, F.lit("A")).otherwise(F.lit("B")).alias("source"),
                    F.greatest("a_rows", "b_rows").alias("rows"))


def duplicate_keys(df: DataFrame, source: str, business: list[str]) -> DataFrame:
    """Non-null ids on more than one row: rows, and distinct business tuples (nulls equal)."""
    versions = (df.where(F.col("USER_ID").isNotNull())
                .groupBy("USER_ID", *business).agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("USER_ID")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") > 1)
            .select(F.lit(source).alias("source"), F.col("USER_ID").alias("user_id"), "rows", "versions"))


def duplicate_key_report(a: DataFrame, b: DataFrame) -> DataFrame:
    return (duplicate_keys(a, "A", ["NAME", "GENDER", "DOB", "CITY"])
            .unionByName(duplicate_keys(b, "B", ["NAME", "GENDER", "DOB", "EMAIL", "COUNTRY"])))


def exact_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (nulls equal), with the number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def latest_records(df: DataFrame, source: str, line_col: str, extra: list[str]) -> DataFrame:
    """Per non-null id, the row with the latest EXTRACTED_AT, ties to the greater file then line.

    ``max`` over a struct is combined map-side, so no task sees all rows of an id.
    """
    fields = ["EXTRACTED_AT", "SOURCE_FILE", line_col, "NAME", "GENDER", "DOB", *extra]
    best = (df.where(F.col("USER_ID").isNotNull())
            .groupBy("USER_ID").agg(F.max(F.struct(*fields)).alias("r")))
    cols = {c: F.col("r")[c] for c in fields}
    return best.select(
        F.lit(source).alias("source"), F.col("USER_ID").alias("user_id"),
        cols["NAME"].alias("name"), cols["GENDER"].alias("gender"), cols["DOB"].alias("dob"),
        (cols["CITY"] if "CITY" in cols else F.lit(None).cast("string")).alias("city"),
        (cols["EMAIL"] if "EMAIL" in cols else F.lit(None).cast("string")).alias("email"),
        (cols["COUNTRY"] if "COUNTRY" in cols else F.lit(None).cast("string")).alias("country"),
        cols["SOURCE_FILE"].alias("source_file"), cols[line_col].cast("bigint").alias("line_no"),
        cols["EXTRACTED_AT"].alias("extracted_at"),
    )


def latest_record_per_user(a: DataFrame, b: DataFrame) -> DataFrame:
    return (latest_records(a, "A", "LINE_NO", ["CITY"])
            .unionByName(latest_records(b, "B", "ROW_NO", ["EMAIL", "COUNTRY"])))


def golden_user_record(a: DataFrame, b: DataFrame) -> DataFrame:
    """One resolved record per id from each partner's latest record, A taking priority."""
    la = latest_records(a, "A", "LINE_NO", ["CITY"]).alias("la")
    lb = latest_records(b, "B", "ROW_NO", ["EMAIL", "COUNTRY"]).alias("lb")
    j = la.join(lb, F.col("la.user_id") == F.col("lb.user_id"), "full_outer")

    def pick(c: str) -> F.Column:
        return F.coalesce(null_tokens(F.col(f"la.{c}")), null_tokens(F.col(f"lb.{c}")))

    return j.select(
        F.coalesce(F.col("la.user_id"), F.col("lb.user_id")).alias("user_id"),
        pick("name").alias("name"),
        standardize_gender(pick("gender")).alias("gender"),
        parse_date_lenient(pick("dob")).alias("dob"),
        null_tokens(F.col("la.city")).alias("city"),
        null_tokens(F.col("lb.email")).alias("email"),
        null_tokens(F.col("lb.country")).alias("country"),
        F.concat(F.when(F.col("la.user_id").isNotNull(), F.lit("A")).otherwise(F.lit("")),
                 F.when(F.col("lb.user_id").isNotNull(), F.lit("B")).otherwise(F.lit(""))).alias("sources"),
    )
