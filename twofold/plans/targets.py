"""Comparisons of a new FINAL load with the final target as loaded before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.functions.dates import age_at, parse_dmy
from twofold.plans.layers import FINAL_COLUMNS

TUPLE = ["NAME", "EMAIL", "GENDER", "DOB"]


def current_final(target: DataFrame) -> DataFrame:
    """The loaded final target with upper-case FINAL column names."""
    return target.toDF(*[c.upper() for c in target.columns]).select(*FINAL_COLUMNS)


def target_duplicate_rows(target: DataFrame) -> DataFrame:
    """Rows of the target that occur more than once (all columns equal, nulls equal)."""
    return (target.groupBy(*target.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def _per_id_changes(new: DataFrame, current: DataFrame) -> DataFrame:
    """Per user id (null is one id): distinct tuples on each side and its change kind."""
    tagged = (new.select("USER_ID", *TUPLE, F.lit(1).alias("is_new"), F.lit(0).alias("is_cur"))
              .unionByName(current.select("USER_ID", *TUPLE, F.lit(0).alias("is_new"), F.lit(1).alias("is_cur"))))
    per_tuple = tagged.groupBy("USER_ID", *TUPLE).agg(F.max("is_new").alias("n"), F.max("is_cur").alias("c"))
    per_id = per_tuple.groupBy("USER_ID").agg(
        F.sum("n").alias("new_tuples"), F.sum("c").alias("cur_tuples"),
        F.sum(((F.col("n") + F.col("c")) == 1).cast("int")).alias("one_sided"))
    kind = (F.when(F.col("cur_tuples") == 0, F.lit("inserted"))
            .when(F.col("new_tuples") == 0, F.lit("deleted"))
            .when(F.col("one_sided") == 0, F.lit("unchanged")).otherwise(F.lit("changed")))
    return per_id.withColumn("change", kind)


def target_changed_users(new: DataFrame, current: DataFrame) -> DataFrame:
    """The ids a new load would insert, delete or change, with their distinct tuple counts."""
    return (_per_id_changes(new, current).where(F.col("change") != "unchanged")
            .select(F.col("USER_ID").alias("user_id"), "change",
                    F.col("new_tuples").cast("bigint").alias("new_versions"),
                    F.col("cur_tuples").cast("bigint").alias("current_versions")))


def target_change_summary(new: DataFrame, current: DataFrame) -> DataFrame:
    """Ids inserted, deleted, changed or unchanged by a new load, by their sets of
    distinct (NAME, EMAIL, GENDER, DOB) tuples; all four kinds are output."""
    kinds = ("inserted", "deleted", "changed", "unchanged")
    row = _per_id_changes(new, current).select(F.col("change").alias("k")).agg(
        *[F.sum((F.col("k") == k).cast("int")).alias(k) for k in kinds])
    structs = [F.struct(F.lit(k).alias("change"), F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias("users"))
               for k in kinds]
    return row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def upsert_by_key(new: DataFrame, target: DataFrame, key: str = "USER_ID") -> DataFrame:
    """Every new row, plus the target rows whose key (null-safe) no new row carries.

    Running it again with the same new rows gives the same result.
    """
    new_keys = new.select(F.col(key).alias("__k")).distinct()
    kept = target.join(new_keys, target[key].eqNullSafe(new_keys["__k"]), "left_anti")
    return new.select(*target.columns).unionByName(kept)


def scd2_history(new: DataFrame, current: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Versioned history of (USER_ID, NAME, EMAIL, GENDER, DOB) tuples.

    Old versions come from the loaded target (valid from their earliest load);
    a user's old versions that the new load does not confirm close at
    ``load_ts``, users absent from the new load keep theirs open, and new
    tuples open at ``load_ts``.
    """
    ts = F.lit(load_ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    cols = ["USER_ID", *TUPLE]
    old = current.groupBy(*cols).agg(F.min("LOAD_TIMESTAMP").alias("first_loaded"))
    tagged = (old.select(*cols, "first_loaded", F.lit(1).alias("o"), F.lit(0).alias("n"))
              .unionByName(new.select(*cols, F.lit(None).cast("timestamp_ntz").alias("first_loaded"),
                                      F.lit(0).alias("o"), F.lit(1).alias("n"))))
    versions = tagged.groupBy(*cols).agg(F.min("first_loaded").alias("first_loaded"),
                                         F.max("o").alias("is_old"), F.max("n").alias("is_new"))
    new_users = new.select(F.col("USER_ID").alias("__u")).distinct().withColumn("__in_new", F.lit(True))
    v = versions.join(new_users, versions["USER_ID"].eqNullSafe(new_users["__u"]), "left")
    in_new = F.coalesce(F.col("__in_new"), F.lit(False))
    valid_from = F.when(F.col("is_old") == 1, F.col("first_loaded")).otherwise(ts)
    valid_to = F.when((F.col("is_old") == 1) & (F.col("is_new") == 0) & in_new, ts)
    return v.select(*cols, valid_from.alias("valid_from"), valid_to.alias("valid_to"),
                    valid_to.isNull().alias("is_current"))


def target_age_check(target: DataFrame) -> DataFrame:
    """Target rows whose stored age disagrees with their birth date at their load date.

    The load date is the (zone-free) date of ``load_timestamp``; a birth date
    that does not read as ``dd-MM-yyyy`` gives a null expected age and is reported.
    """
    t = target.toDF(*[c.lower() for c in target.columns])
    born = parse_dmy(F.col("dob"))
    expected = age_at(born, F.to_date(F.col("load_timestamp")))
    return (t.select("user_id", "dob", "age", "load_timestamp", expected.alias("expected_age"))
            .where(~F.col("age").eqNullSafe(F.col("expected_age"))))
