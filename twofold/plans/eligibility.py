"""Who reaches the FINAL layer, who does not and why, and since when.

A pair's birth date is partner A's unless that is missing, then partner B's.
So a few counts per user id and partner tell everything about the id's pairs:
each partner is aggregated by id first and no pairs are formed, however many
rows share an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twofold.context import RunClock
from twofold.functions.dates import age_in_years, clean_date_text, parse_clean_with_format, parse_date_lenient
from twofold.functions.text import null_tokens
from twofold.plans.analytics import birthday_in
from twofold.plans.layers import POS, first_pair_date_format, positioned
from twofold.plans.runlog import utc_day


def exclusion_reasons(a: DataFrame, b: DataFrame, clock: RunClock, a_order: tuple[str, ...],
                      b_order: tuple[str, ...], threshold: int = 18) -> DataFrame:
    """One row per user id (null is one id) with the reason it is or is not in FINAL.

    ``pairs`` and ``kept`` count the id's pairs and those older than
    ``threshold``.  ``outcome`` is ``final``, ``a_only``, ``b_only``,
    ``under_age``, ``bad_dob`` (a date text, but none that can be read) or
    ``no_dob``.  ``lost_to_a`` counts the pairs that an unreadable date of
    partner A keeps out although partner B's date would let them in.
    """
    fmt = first_pair_date_format(positioned(a, a_order, 0).withColumnRenamed(POS, "__apos"),
                                 positioned(b, b_order, 1).withColumnRenamed(POS, "__bpos"), "DOB", "DOB")

    def per_id(df: DataFrame, side: str) -> DataFrame:
        rows = df.select("USER_ID", null_tokens(F.col("DOB")).alias("text"))
        rows = rows.withColumn("clean", clean_date_text("text")).withColumn("fmt", fmt)
        rows = rows.withColumn("age", age_in_years(parse_clean_with_format(F.col("clean"), F.col("fmt")), clock.as_of))
        return rows.groupBy(F.col("USER_ID").alias(f"{side}_id")).agg(
            F.count("*").alias(f"{side}_rows"), F.count("text").alias(f"{side}_texts"),
            F.count("age").alias(f"{side}_ages"), F.count_if(F.col("age") > threshold).alias(f"{side}_adults"))

    ids = per_id(a, "a").join(per_id(b, "b"), F.col("a_id").eqNullSafe(F.col("b_id")), "full_outer")
    ids = ids.select(F.coalesce("a_id", "b_id").alias("user_id"),
                     *[F.coalesce(c, F.lit(0)).alias(c) for c in ids.columns if not c.endswith("_id")])

    def pairs_with(what: str) -> Column:
        """Pairs whose date is A's and counts as ``what``, and those that fall back to such a date of B."""
        return F.col(f"a_{what}") * F.col("b_rows") + (F.col("a_rows") - F.col("a_texts")) * F.col(f"b_{what}")

    kept = pairs_with("adults")
    outcome = (F.when(kept > 0, "final").when(F.col("b_rows") == 0, "a_only").when(F.col("a_rows") == 0, "b_only")
               .when(pairs_with("ages") > 0, "under_age").when(pairs_with("texts") > 0, "bad_dob").otherwise("no_dob"))
    return ids.select("user_id", outcome.alias("outcome"), (F.col("a_rows") * F.col("b_rows")).alias("pairs"),
                      kept.alias("kept"), ((F.col("a_texts") - F.col("a_ages")) * F.col("b_adults")).alias("lost_to_a"))


def eligible_by_month(a: DataFrame, b: DataFrame, threshold: int = 18) -> DataFrame:
    """Matched and eligible users as they stood at the end of every month with or between arrivals.

    A pair is known once both its rows have arrived (``RECEIVED_AT``, UTC).
    Each date is read on its own.  Rows without an arrival time or a user id
    match nothing; neither count ever falls.
    """
    def arrivals(df: DataFrame) -> DataFrame:
        text = null_tokens(F.col("DOB"))
        adult = F.trunc(birthday_in(parse_date_lenient(text), threshold + 1), "month")
        return df.where("RECEIVED_AT is not null").select(
            "USER_ID", F.trunc(utc_day(F.col("RECEIVED_AT")), "month").alias("month"), text.isNull().alias("open"), adult.alias("adult"))

    a, b = arrivals(a), arrivals(b)
    both = F.when(F.col("adult").isNotNull(), F.greatest("month", "adult"))
    ka = a.where("USER_ID is not null").groupBy("USER_ID").agg(
        F.min("month").alias("a_known"), F.min(both).alias("a_adult"), F.min(F.when(F.col("open"), F.col("month"))).alias("a_open"))
    kb = b.where("USER_ID is not null").groupBy("USER_ID").agg(F.min("month").alias("b_known"), F.min(both).alias("b_adult"))
    by_a = F.when(F.col("a_adult").isNotNull(), F.greatest("a_adult", "b_known"))
    by_b = F.when(F.col("a_open").isNotNull() & F.col("b_adult").isNotNull(), F.greatest("a_open", "b_adult"))
    users = ka.join(kb, "USER_ID").select(F.greatest("a_known", "b_known").alias("matched"), F.least(by_a, by_b).alias("eligible"))
    # From here on there is one row per month.
    since = users.select(F.explode(F.array(
        F.struct(F.col("matched").alias("month"), F.lit(1).alias("m"), F.lit(0).alias("e")),
        F.struct(F.col("eligible").alias("month"), F.lit(0).alias("m"), F.lit(1).alias("e")))).alias("s")).select("s.*")
    since = since.groupBy("month").agg(F.sum("m").alias("m"), F.sum("e").alias("e"))
    span = a.select("month").unionByName(b.select("month")).agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = span.where("first is not null").select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.join(since, "month", "left").select(
        F.last_day("month").alias("month_end"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(name) for c, name in (("m", "matched_users"), ("e", "eligible_users"))])
