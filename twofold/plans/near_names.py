"""People whom the partners may know under different ids: nearly equal names among users known to one partner only.

Comparing all names with all others would not scale.  A name within ``k`` edits
of another holds at least one of the other's ``k + 1`` equal parts unchanged and
hardly moved, so only names that share such a part are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twofold.context import cut_lineage
from twofold.functions.dates import parse_date_lenient
from twofold.functions.text import name_words

MOST_EDITS = 2
# One edit is allowed for each so many characters of the shorter name.
CHARACTERS_PER_EDIT = 6


def _edits(length: str) -> Column:
    return F.least(F.lit(MOST_EDITS), F.expr(f"{length} div {CHARACTERS_PER_EDIT}")).cast("int")


def _people(df: DataFrame, other: DataFrame) -> DataFrame:
    """Distinct ids, names and birth dates of the users whom only ``df`` has."""
    ids = other.select("USER_ID").where("USER_ID is not null").distinct()
    rows = df.where("USER_ID is not null").join(ids, "USER_ID", "left_anti")
    return rows.select(F.col("USER_ID").alias("id"), name_words("NAME").alias("name"), parse_date_lenient("DOB").alias("born")).where("name is not null").distinct()


def _by_rows(people: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ids that have one row, and those of ids that have more."""
    more = people.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    return people.join(more, "id", "left_anti"), people.join(more, "id", "left_semi")


def near_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pair of a ``name`` in ``left`` and one in ``right`` that are near, with the ``edits`` between them.

    An edit inserts, deletes or replaces one character.  Near names are at most
    ``MOST_EDITS`` edits apart, and one for each ``CHARACTERS_PER_EDIT``
    characters of the shorter name.  Returns ``left_name``, ``right_name`` and
    ``edits``, each pair once.
    """
    # A part is known by the length of the name that it was cut from, its number and its text.
    begin, end = F.expr("part * length div (edits + 1)"), F.expr("(part + 1) * length div (edits + 1)")
    numbered = F.explode(F.sequence(F.lit(0), F.col("edits"))).alias("part")

    def key(name: str, start: Column) -> Column:
        return F.xxhash64("length", "part", F.substring(F.col(name), start + 1, F.col("end") - F.col("begin"))).alias("key")

    cut = right.select(F.col("name").alias("right_name")).distinct().withColumn("length", F.char_length("right_name"))
    cut = cut.withColumn("edits", _edits("length")).select("*", numbered).withColumns({"begin": begin, "end": end})
    cut = cut.select("right_name", key("right_name", F.col("begin")))

    sought = left.select(F.col("name").alias("left_name")).distinct().withColumn("own", F.char_length("left_name"))
    lengths = F.sequence(F.greatest(F.lit(1), F.col("own") - MOST_EDITS), F.col("own") + MOST_EDITS)
    sought = sought.select("*", F.explode(lengths).alias("length")).withColumn("edits", _edits("length")).where("abs(own - length) <= edits")
    sought = sought.select("*", numbered).withColumns({"begin": begin, "end": end})
    # The edits before a part move it, and those after it must make up for the rest of the difference in length.
    moves = F.sequence(F.expr("-((edits - own + length) div 2)").cast("int"), F.expr("(edits + own - length) div 2").cast("int"))
    sought = sought.select("*", F.explode(moves).alias("move")).where("begin + move >= 0 and end + move <= own")
    sought = sought.select("left_name", key("left_name", F.col("begin") + F.col("move")))

    edits = F.levenshtein("left_name", "right_name", MOST_EDITS)
    pairs = sought.join(cut, "key").select("left_name", "right_name", edits.alias("edits")).where("edits >= 0")
    shorter = F.least(F.char_length("left_name"), F.char_length("right_name"))
    return pairs.where(F.col("edits") * CHARACTERS_PER_EDIT <= shorter).distinct()


def near_name_matches(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pairs of ids, one known to each partner only, with near names and birth dates that do not disagree.

    A name is compared by its words in alphabetical order.  Dates agree if they
    are equal or one is missing or unreadable.  ``edits`` is the fewest edits
    between matching rows; ``same_dob`` tells whether some have equal dates.
    """
    left, right = cut_lineage(_people(a, b)), cut_lineage(_people(b, a))
    near = cut_lineage(near_names(left, right))
    # Each pair of agreeing dates has exactly one mark in common.
    born = F.col("born").cast("string")
    asks = F.when(born.isNull(), F.array(F.lit("any"))).otherwise(F.array(born, F.lit("none")))
    answers = F.array(F.coalesce(born, F.lit("none")), F.lit("any"))
    exact = ~F.col("mark").isin("any", "none")

    def matches(left: DataFrame, right: DataFrame) -> DataFrame:
        asking = left.join(near, F.col("name") == F.col("left_name")).select(
            F.col("id").alias("a_user_id"), "right_name", "edits", F.explode(asks).alias("mark"))
        answering = right.select(F.col("id").alias("b_user_id"), F.col("name").alias("right_name"), F.explode(answers).alias("mark"))
        return asking.join(answering, ["right_name", "mark"]).select("a_user_id", "b_user_id", F.col("edits").cast("bigint").alias("edits"), exact.alias("same_dob"))

    # Ids with one name and date match once.  Only pairs with another id are brought together,
    # since common names make far more pairs than there are people.
    (left_once, left_more), (right_once, right_more) = _by_rows(left), _by_rows(right)
    repeated = matches(left_more, right).unionByName(matches(left_once, right_more))
    return matches(left_once, right_once).unionByName(
        repeated.groupBy("a_user_id", "b_user_id").agg(F.min("edits").alias("edits"), F.bool_or("same_dob").alias("same_dob")))
