"""Property tests: cleaning rules against plain-Python statements of them, and
layer results that do not depend on how the input is partitioned."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import rows_of_spark
from twofold.context import RunClock
from twofold.functions.dates import age_in_years, parse_date_lenient
from twofold.functions.scalar import apply_scalar
from twofold.functions.text import standardize_gender
from twofold.plans import layers

SPACES = [" ", "\t", " ", " ", "\n", "\x1c"]
SPELLINGS = ["male", "m", "female", "f", "unknown", "other", "x", "", "NA", "mal e"]


def python_gender(v):
    if v is None:
        return "O"
    return {"male": "M", "m": "M", "female": "F", "f": "F"}.get(v.strip().lower(), "O")


def python_age(born: dt.date, today: dt.date) -> int:
    return today.year - born.year - ((today.month, today.day) < (born.month, born.day))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.builds(
    lambda pre, word, upper, post: pre + (word.upper() if upper else word) + post,
    st.sampled_from(["", *SPACES]), st.sampled_from(SPELLINGS), st.booleans(), st.sampled_from(["", *SPACES]))),
    min_size=1, max_size=30))
def test_gender_code_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, g string")
    got = {r["i"]: r["c"] for r in df.select("i", standardize_gender("g").alias("c")).collect()}
    assert got == {i: python_gender(v) for i, v in enumerate(values)}
    via_udf = {r["i"]: r["c"] for r in df.select("i", apply_scalar("g", python_gender).alias("c")).collect()}
    assert via_udf == got


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(1700, 1, 1), dt.date(2200, 12, 31)),
                          st.dates(dt.date(1700, 1, 1), dt.date(2200, 12, 31))), min_size=1, max_size=30))
def test_age_matches_tuple_comparison(spark, pairs):
    today = pairs[0][1]
    df = spark.createDataFrame([(i, b.isoformat()) for i, (b, _) in enumerate(pairs)], "i int, dob string")
    out = df.select("i", age_in_years(F.to_date("dob"), today).alias("age")).collect()
    assert {r["i"]: r["age"] for r in out} == {i: python_age(b, today) for i, (b, _) in enumerate(pairs)}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(1000, 3000), st.integers(0, 13), st.integers(0, 32),
                          st.sampled_from(["-", "/", "."]), st.booleans()), min_size=1, max_size=30))
def test_lenient_parse_matches_python(spark, parts):
    texts = [f"{y}{s}{m if short else f'{m:02d}'}{s}{d}" for y, m, d, s, short in parts]

    def expected(t):
        y, m, d, s, _ = parts[texts.index(t)]
        if s == ".":
            return None
        try:
            v = dt.date(y, m, d)
        except ValueError:
            return None
        return v if 1677 <= y <= 2262 else None
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", parse_date_lenient("t").alias("d")).collect()}
    assert got == {t: expected(t) for t in texts}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from twofold.sources.tables import A_ORDER, B_ORDER, source_a, source_b
    clock = RunClock.at("2026-02-09", "2026-02-09 02:42:25")
    a, b = source_a(spark, sf001), source_b(spark, sf001)
    base_raw = rows_of_spark(layers.raw_layer(a, b, clock, a_order=A_ORDER, b_order=B_ORDER))
    base_final = rows_of_spark(layers.final_layer(a, b, clock, a_order=A_ORDER, b_order=B_ORDER))
    for n in (1, 7):
        ra, rb = a.repartition(n), b.repartition(n, "USER_ID")
        assert rows_of_spark(layers.raw_layer(ra, rb, clock, a_order=A_ORDER, b_order=B_ORDER)) == base_raw
        assert rows_of_spark(layers.final_layer(ra, rb, clock, a_order=A_ORDER, b_order=B_ORDER)) == base_final
    assert sum(base_raw.values()) == a.count() + b.count()
