"""Reports over the layers and the sources: distributions, quality checks, lineage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twofold.functions.dates import parse_date_lenient
from twofold.functions.text import is_missing, name_key, null_tokens, standardize_gender, strip_edges

AGE_BANDS = (("19-24", 19, 24), ("25-34", 25, 34), ("35-44", 35, 44),
             ("45-54", 45, 54), ("55-64", 55, 64), ("65+", 65, None))


def age_band(age: Column) -> Column:
    out = None
    for name, lo, hi in AGE_BANDS:
        cond = (age >= lo) if hi is None else age.between(lo, hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def age_band_distribution(final: DataFrame) -> DataFrame:
    """FINAL rows and distinct users per age band and gender."""
    return (final.groupBy(age_band(F.col("AGE")).alias("band"), F.col("GENDER").alias("gender"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("USER_ID").alias("users")))


def tidy_label(c: Column, unknown: str = "UNKNOWN") -> Column:
    """Trimmed, upper-cased label; null, token or blank values become ``unknown``."""
    t = F.upper(null_tokens(strip_edges(c)))
    return F.when(t.isNull() | (t == ""), F.lit(unknown)).otherwise(t)


def eligible_by_country(kept_pairs: DataFrame, country_col: str = "B_COUNTRY") -> DataFrame:
    """Kept FINAL pairs per partner B country: rows, distinct users, mean age."""
    return (kept_pairs.groupBy(tidy_label(F.col(country_col)).alias("country"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("USER_ID").alias("users"),
                 F.avg("AGE").alias("avg_age")))


def users_by_city(raw_with_source: DataFrame, source_col: str = "SOURCE") -> DataFrame:
    """RAW partner A rows per city: rows, distinct users, mean of known ages."""
    return (raw_with_source.where(F.col(source_col) == "A")
            .groupBy(tidy_label(F.col("CITY")).alias("city"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("USER_ID").alias("users"),
                 F.avg("AGE").alias("avg_age")))


def email_domain(email: Column) -> Column:
    """``missing``, ``invalid`` or the text after the one ``@`` of a trimmed, lower-cased address."""
    e = F.lower(strip_edges(email))
    parts = F.split(e, "@", -1)
    ok = (F.size(parts) == 2) & (F.length(parts[0]) > 0) & (F.length(parts[1]) > 0)
    return (F.when(is_missing(e), F.lit("missing"))
            .when(ok, F.element_at(parts, 2)).otherwise(F.lit("invalid")))


def email_domain_counts(b: DataFrame) -> DataFrame:
    return (b.groupBy(email_domain(F.col("EMAIL")).alias("domain"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("USER_ID").alias("users")))


_LABEL = r"[A-Za-z0-9-]+"
_DOMAIN = rf"^{_LABEL}(\.{_LABEL})+$"


def email_problem(email: Column) -> Column:
    """Why a present address is malformed (``at_count``, ``bad_local``, ``bad_domain``), else null."""
    e = strip_edges(email)
    parts = F.split(e, "@", -1)
    local, domain = F.element_at(parts, 1), F.element_at(parts, -1)
    return (F.when(is_missing(e), F.lit(None))
            .when(F.size(parts) != 2, F.lit("at_count"))
            .when((F.length(local) == 0) | local.rlike(r"(?U)\s"), F.lit("bad_local"))
            .when(~domain.rlike(_DOMAIN), F.lit("bad_domain")))


def invalid_email_report(b: DataFrame) -> DataFrame:
    return (b.select(F.col("SOURCE_FILE").alias("source_file"), F.col("ROW_NO").alias("row_no"),
                     F.col("USER_ID").alias("user_id"), F.col("EMAIL").alias("email"),
                     email_problem(F.col("EMAIL")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def _attribute_counts(df: DataFrame, side: str, other: str) -> DataFrame:
    """Per id, attribute and cleaned usable value: rows of this side; ``row`` counts all rows."""
    gender = standardize_gender("GENDER")
    values = {
        "row": F.lit(""), "gender": F.when(gender.isin("M", "F"), gender),
        "dob": parse_date_lenient("DOB").cast("string"), "name": F.when(~is_missing("NAME"), name_key("NAME")),
    }
    cleaned = df.where(F.col("USER_ID").isNotNull()).select("USER_ID", *(v.alias(k) for k, v in values.items()))
    return (cleaned.select("USER_ID", F.explode(F.create_map(*(x for k in values for x in (F.lit(k), F.col(k))))).alias("attribute", "value"))
            .where(F.col("value").isNotNull())
            .select(F.col("USER_ID").alias("user_id"), "attribute", "value", F.lit(1).alias(side), F.lit(0).alias(other)))


def conflicting_attributes(a: DataFrame, b: DataFrame) -> DataFrame:
    """Ids whose partners disagree, after cleaning, on gender, birth date or name.

    No pairs are formed.  The pairs of an id that disagree on an attribute are
    all pairs with usable values, less those with equal ones; both follow from
    row counts per value.  The rows of a hot id are thus counted map-side and
    spread by value.
    """
    per_value = (_attribute_counts(a, "a", "b").unionByName(_attribute_counts(b, "b", "a"))
                 .groupBy("user_id", "attribute", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))

    def total(attribute: str, count: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("attribute") == attribute, count)), F.lit(0))

    def conflicts(attribute: str) -> Column:
        both = total(attribute, F.col("a")) * total(attribute, F.col("b"))
        return (both - total(attribute, F.col("a") * F.col("b"))).alias(f"{attribute}_conflicts")

    per_user = per_value.groupBy("user_id").agg(
        (total("row", F.col("a")) * total("row", F.col("b"))).alias("pairs"), *(conflicts(x) for x in ("gender", "dob", "name")))
    return per_user.where((F.col("gender_conflicts") + F.col("dob_conflicts") + F.col("name_conflicts")) > 0)


def _check(name: str, failing: DataFrame) -> DataFrame:
    """A one-row check result from a one-row frame holding ``failing``."""
    v = F.coalesce(F.col("failing"), F.lit(0)).cast("bigint")
    return failing.select(F.lit(name).alias("check_name"), v.alias("failing_rows"), (v == 0).alias("passed"))


def layer_consistency_check(raw: DataFrame, final: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """The laws RAW and FINAL keep, one row per check with its failing rows.

    Each check is its own aggregate; checks over keys work on per-key counts,
    so hot ids never skew a join.
    """
    codes = ("M", "F", "O")
    bad_gender = (~F.coalesce(F.col("GENDER").isin(*codes), F.lit(False))).cast("int")
    counts = (raw.select(F.lit(1).alias("r"))
              .unionByName(a.select(F.lit(-1).alias("r")))
              .unionByName(b.select(F.lit(-1).alias("r"))))
    raw_count = counts.agg(F.abs(F.sum("r")).alias("failing"))
    genders = raw.select(bad_gender.alias("x")).unionByName(final.select(bad_gender.alias("x")))
    gender_domain = genders.agg(F.sum("x").alias("failing"))
    final_age = final.agg(F.sum((F.col("AGE").isNull() | (F.col("AGE") <= 18)).cast("int")).alias("failing"))

    fk = final.groupBy("USER_ID").agg(F.count(F.lit(1)).alias("n"))
    ka = a.select("USER_ID").distinct().select(F.col("USER_ID").alias("ka"), F.lit(1).alias("in_a"))
    kb = b.select("USER_ID").distinct().select(F.col("USER_ID").alias("kb"), F.lit(1).alias("in_b"))
    fk = (fk.join(ka, fk["USER_ID"].eqNullSafe(ka["ka"]), "left")
          .join(kb, fk["USER_ID"].eqNullSafe(kb["kb"]), "left"))
    final_keys = fk.agg(F.sum(F.when(F.col("in_a").isNull() | F.col("in_b").isNull(), F.col("n"))).alias("failing"))

    fd = final.groupBy("USER_ID", "DOB").agg(F.count(F.lit(1)).alias("n"))
    rd = raw.select("USER_ID", "DOB").distinct().toDF("r_id", "r_dob")
    unmatched = fd.join(rd, fd["USER_ID"].eqNullSafe(rd["r_id"]) & fd["DOB"].eqNullSafe(rd["r_dob"]), "left_anti")
    dob_agreement = unmatched.agg(F.sum("n").alias("failing"))
    out = None
    for name, df in (("raw_count", raw_count), ("gender_domain", gender_domain), ("final_age", final_age),
                     ("final_keys", final_keys), ("dob_agreement", dob_agreement)):
        part = _check(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def birthday_in(dob: Column, years: int) -> Column:
    """The date ``years`` after ``dob``; a 29 February birthday falls on 1 March.

    ``add_months`` gives 28 February where the 29th is missing.
    """
    shifted = F.add_months(dob, 12 * years)
    return F.date_add(shifted, (F.day(shifted) != F.day(dob)).cast("int"))


def upcoming_eligibility(pairs: DataFrame, as_of: dt.date, threshold: int = 18, days: int = 30) -> DataFrame:
    """Pairs aged exactly ``threshold`` whose next birthday falls within ``days`` after ``as_of``."""
    on = birthday_in(F.col("__dob"), threshold + 1)
    start = as_of + dt.timedelta(days=1)
    end = as_of + dt.timedelta(days=days)
    return (pairs.where(F.col("AGE") == threshold)
            .select("USER_ID", F.col("__dob").alias("dob"), on.alias("eligible_on"))
            .where(F.col("eligible_on").between(F.lit(start), F.lit(end)))
            .distinct())


def _delay_hours(received: Column, extracted: Column) -> Column:
    return (F.unix_micros(received) - F.unix_micros(extracted)) / F.lit(3_600_000_000.0)


def late_row_report(a: DataFrame, b: DataFrame, hours: float = 24.0) -> DataFrame:
    """Files received more than ``hours`` after they were cut, with their delay and rows."""
    def files(df: DataFrame, source: str) -> DataFrame:
        return (df.groupBy("SOURCE_FILE", "EXTRACTED_AT", "RECEIVED_AT").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(source).alias("source"), F.col("SOURCE_FILE").alias("source_file"),
                        F.col("EXTRACTED_AT").alias("extracted_at"), F.col("RECEIVED_AT").alias("received_at"),
                        _delay_hours(F.col("RECEIVED_AT"), F.col("EXTRACTED_AT")).alias("delay_hours"), "rows"))
    return files(a, "A").unionByName(files(b, "B")).where(F.col("delay_hours") > hours)


def walk_in_account_profile(a: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ids holding at least ``min_share`` of A's rows: rows, share, and distinct people.

    At most ``1 / min_share`` ids qualify, so the heavy-id list is broadcast
    with a proven bound; people are counted from distinct (name key, date) pairs.
    """
    total = a.agg(F.count(F.lit(1))).scalar()
    per_id = a.where(F.col("USER_ID").isNotNull()).groupBy("USER_ID").agg(F.count(F.lit(1)).alias("rows"))
    heavy = per_id.where(F.col("rows") >= total * F.lit(min_share)).withColumn("share", F.col("rows") / total)
    people_rows = (a.where(~is_missing("NAME") & ~is_missing("DOB"))
                   .join(F.broadcast(heavy.select("USER_ID")), "USER_ID")
                   .select("USER_ID", name_key("NAME").alias("nk"), strip_edges("DOB").alias("d"))
                   .where(F.col("nk").isNotNull())
                   .distinct()
                   .groupBy("USER_ID").agg(F.count(F.lit(1)).alias("people")))
    return (heavy.join(people_rows, "USER_ID", "left")
            .select(F.col("USER_ID").alias("user_id"), "rows", "share",
                    F.coalesce("people", F.lit(0)).cast("bigint").alias("people")))


def source_file_lineage(a: DataFrame, b: DataFrame, kept_pairs: DataFrame) -> DataFrame:
    """Per source file: rows, rows without key, and kept FINAL pairs it contributed.

    ``kept_pairs`` carries the ``__pos`` struct of :func:`twofold.plans.layers.resolved_pairs`.
    """
    def files(df: DataFrame, source: str, pos: str) -> DataFrame:
        per = df.groupBy("SOURCE_FILE").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("USER_ID").isNull().cast("int")).alias("null_key_rows"))
        pairs = (kept_pairs.groupBy(F.col("__pos")[pos]["p0"].alias("SOURCE_FILE"))
                 .agg(F.count(F.lit(1)).alias("final_pairs")))
        return (per.join(pairs, "SOURCE_FILE", "left")
                .select(F.lit(source).alias("source"), F.col("SOURCE_FILE").alias("source_file"), "rows",
                        F.col("null_key_rows").cast("bigint").alias("null_key_rows"),
                        F.coalesce("final_pairs", F.lit(0)).alias("final_pairs")))
    return files(a, "A", "__apos").unionByName(files(b, "B", "__bpos"))



def final_pairs_per_user(final: DataFrame) -> DataFrame:
    """Kept FINAL pairs per user id (null is one id), with the distinct names and
    e-mails behind them: the ids whose rows multiply in the target."""
    return (final.groupBy(F.col("USER_ID").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.countDistinct("NAME").alias("names"),
                 F.countDistinct("EMAIL").alias("emails")))
