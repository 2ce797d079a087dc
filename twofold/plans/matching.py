"""Matches between the partners beyond equal ids at one moment: by person, as known earlier, and over time.

Rows are first reduced to one for each id and moment, or each person, so a
shared account with very many rows costs one row for each file it came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twofold.functions.dates import parse_date_lenient
from twofold.functions.text import name_key, name_words, standardize_gender

SHARED_PERCENT = 1


def shared_ids(a: DataFrame, percent: int = SHARED_PERCENT) -> DataFrame:
    """Ids that hold at least ``percent`` of partner A's rows, such as a walk-in account; at most ``100 / percent``."""
    total = a.agg(F.count("*")).scalar()
    counts = a.where("USER_ID is not null").groupBy("USER_ID").agg(F.count("*").alias("n"))
    return counts.where(100 * F.col("n") >= percent * total).select("USER_ID")


def persons(df: DataFrame, *columns: str) -> DataFrame:
    """``columns`` with ``person`` (name words and birth date); null where either is missing."""
    rows = df.select(*columns, name_words("NAME").alias("words"), parse_date_lenient("DOB").alias("born"))
    known = F.col("words").isNotNull() & F.col("born").isNotNull()
    return rows.select(*columns, F.when(known, F.struct("words", "born")).alias("person"))


def recover_lost_users(a: DataFrame, b: DataFrame) -> DataFrame:
    """The partner B user behind each partner A line that matching by id misses.

    A line is lost if its id is null, shared by many people (see
    :func:`shared_ids`), or unknown to partner B.  ``candidates`` counts the
    partner B ids of the same person: equal words in the name, in any order,
    and an equal birth date.  ``match_id`` is set if there is just one.
    Lines repeated in a file sent twice count once.
    """
    shared = F.broadcast(shared_ids(a))
    lines = a.dropDuplicates(["SOURCE_FILE", "LINE_NO"])
    unshared = lines.join(shared, "USER_ID", "left_anti")
    lost = unshared.join(b.select("USER_ID").distinct(), "USER_ID", "left_anti").unionByName(lines.join(shared, "USER_ID", "left_semi"))
    known = persons(b.where("USER_ID is not null").join(shared, "USER_ID", "left_anti"), "USER_ID").where("person is not null")
    users = known.distinct().groupBy("person").agg(F.count("*").alias("n"), F.min("USER_ID").alias("first_id"))
    rows = persons(lost, "SOURCE_FILE", "LINE_NO", "USER_ID").join(users, "person", "left")
    return rows.select(
        F.col("SOURCE_FILE").alias("source_file"), F.col("LINE_NO").alias("line_no"), F.col("USER_ID").alias("user_id"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("candidates"), F.when(F.col("n") == 1, F.col("first_id")).alias("match_id"))


def match_as_known(a: DataFrame, b: DataFrame) -> DataFrame:
    """For each partner A line, the partner B record of its user that had arrived when the line was extracted.

    Of the records received by then, the one extracted last counts; ties go to
    the greater file name and row.  ``outcome`` is ``known``, ``later`` if all
    records came afterwards, or ``never`` if there are none, as for a null id.
    Records that arrive later never change an answer.
    """
    lines = a.dropDuplicates(["SOURCE_FILE", "LINE_NO"]).select("SOURCE_FILE", "LINE_NO", "USER_ID", F.col("EXTRACTED_AT").alias("at"))
    record = F.struct("EXTRACTED_AT", "SOURCE_FILE", "ROW_NO")
    arrived = b.where("USER_ID is not null").groupBy("USER_ID", F.col("RECEIVED_AT").alias("at")).agg(F.max(record).alias("record"))
    asked = lines.where("USER_ID is not null").select("USER_ID", "at").distinct()
    events = arrived.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    # Records that arrive at the moment of a question come before it.
    user = Window.partitionBy("USER_ID")
    so_far = user.orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = events.select(
        "USER_ID", "at", "asked", F.max("record").over(so_far).alias("best"), F.count("record").over(user).alias("records"),
    ).where("asked")
    outcome = F.when(F.col("best").isNotNull(), "known").when(F.col("records") > 0, "later").otherwise("never")
    return lines.join(answers, ["USER_ID", "at"], "left").select(
        F.col("SOURCE_FILE").alias("source_file"), F.col("LINE_NO").alias("line_no"), F.col("USER_ID").alias("user_id"),
        F.col("best.SOURCE_FILE").alias("b_source_file"), F.col("best.ROW_NO").alias("b_row_no"), outcome.alias("outcome"))


def all_records(a: DataFrame, b: DataFrame, updates: DataFrame) -> DataFrame:
    """Every row of both extracts and of the update files under its partner (``SOURCE``).

    ``PLACE`` orders the rows of one user that were extracted at the same
    moment: an update after an extract, then by file name and line.
    """
    def rows(df: DataFrame, source, update: bool, line: str) -> DataFrame:
        place = F.struct(F.lit(update).alias("update"), F.col("SOURCE_FILE").alias("file"), F.col(line).cast("bigint").alias("line"))
        email = F.col("EMAIL") if "EMAIL" in df.columns else F.lit(None).cast("string")
        return df.select(source.alias("SOURCE"), "USER_ID", "EXTRACTED_AT", "NAME", "GENDER", "DOB", email.alias("EMAIL"), place.alias("PLACE"))

    return (rows(a, F.lit("A"), False, "LINE_NO").unionByName(rows(b, F.lit("B"), False, "ROW_NO"))
            .unionByName(rows(updates, F.col("SOURCE"), True, "LINE_NO")))


def attribute_history(records: DataFrame) -> DataFrame:
    """The periods in which each partner's record of a user kept its name, gender and birth date.

    ``records`` is as :func:`all_records` gives it.  Of rows extracted at the
    same moment the last one counts.  A state that returns later opens a new
    period; the last period has no end.  Rows without an id are left out.
    """
    state = F.struct("NAME", "GENDER", "DOB")
    moments = records.where("USER_ID is not null").groupBy("SOURCE", "USER_ID", "EXTRACTED_AT").agg(F.max_by(state, F.col("PLACE")).alias("state"))
    cleaned = F.struct(name_key("state.NAME").alias("name_key"), standardize_gender("state.GENDER").alias("gender"),
                       parse_date_lenient("state.DOB").alias("dob"))
    moments = moments.select("SOURCE", "USER_ID", "EXTRACTED_AT", cleaned.alias("state"))
    in_order = Window.partitionBy("SOURCE", "USER_ID").orderBy("EXTRACTED_AT")
    starts = moments.withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return starts.select(
        F.col("SOURCE").alias("source"), F.col("USER_ID").alias("user_id"), F.col("EXTRACTED_AT").alias("valid_from"),
        F.lead("EXTRACTED_AT").over(in_order).alias("valid_to"), "state.*")
