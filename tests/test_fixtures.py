"""Small hand-built sources with known RAW and FINAL results, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from twofold.context import RunClock
from twofold.plans import layers

CLOCK = RunClock.at("2026-02-09", "2026-02-09 02:42:25")
A_SCHEMA = "USER_ID bigint, NAME string, GENDER string, DOB string, CITY string, SOURCE_FILE string, LINE_NO bigint"
B_SCHEMA = ("USER_ID bigint, NAME string, GENDER string, DOB string, EMAIL string, COUNTRY string, "
            "SOURCE_FILE string, ROW_NO bigint")
ORDER_A, ORDER_B = ("SOURCE_FILE", "LINE_NO"), ("SOURCE_FILE", "ROW_NO")


def _a(spark, rows):
    return spark.createDataFrame([(*r, "a.csv", i + 2) for i, r in enumerate(rows)], A_SCHEMA)


def _b(spark, rows):
    return spark.createDataFrame([(*r, "b.xlsx", i + 2) for i, r in enumerate(rows)], B_SCHEMA)


@pytest.fixture(scope="module")
def small(spark):
    a = _a(spark, [(i, f"a{i}", g, d, f"city{i}") for i, g, d in [
        (101, "Male", "1998-05-14"), (102, "m", "2008/07/21"), (103, "Female", "1995-11-02"),
        (104, "M", "2003-09-18"), (105, "f", "2010-01-10"), (106, "Unknown", "1992-12-25"),
        (107, "FEMALE", "1999/04/16")]])
    b = _b(spark, [(i, f"b{i}", g, d, f"u{i}@example.com", "IN") for i, g, d in [
        (101, "male", "1998-05-14"), (104, None, "2003-09-18"), (105, "F", "2010-01-10"),
        (106, "Male", "1992-12-25"), (107, "f", "1999-04-16"), (108, "Female", "1988-03-30"),
        (109, "other", None)]])
    return a, b


def test_small_raw(spark, small):
    a, b = small
    raw = layers.raw_layer(a, b, CLOCK, a_order=ORDER_A, b_order=ORDER_B)
    assert raw.count() == 14
    got = {r["USER_ID"]: (r["GENDER"], r["DOB"], r["AGE"]) for r in raw.where(F.col("CITY").isNotNull()).collect()}
    assert got == {101: ("M", "14-05-1998", 27), 102: ("M", None, None), 103: ("F", "02-11-1995", 30),
                   104: ("M", "18-09-2003", 22), 105: ("F", "10-01-2010", 16), 106: ("O", "25-12-1992", 33),
                   107: ("F", None, None)}
    lenient = layers.raw_layer(a, b, CLOCK, date_formats=("dash", "slash"))
    ages = {r["USER_ID"]: r["AGE"] for r in lenient.where(F.col("CITY").isNotNull()).collect()}
    assert ages[102] == 17 and ages[107] == 26


def test_small_final(spark, small):
    a, b = small
    final = layers.final_layer(a, b, CLOCK, a_order=ORDER_A, b_order=ORDER_B)
    got = sorted((r["USER_ID"], r["GENDER"], r["AGE"]) for r in final.collect())
    assert got == [(101, "M", 27), (104, "M", 22), (106, "O", 33)]
    lenient = layers.final_layer(a, b, CLOCK, date_formats=("dash", "slash"))
    assert sorted(r["USER_ID"] for r in lenient.collect()) == [101, 104, 106, 107]
    assert final.columns == layers.FINAL_COLUMNS
    stamps = {r["LOAD_TIMESTAMP"] for r in final.collect()}
    assert len(stamps) == 1 and str(stamps.pop()) == "2026-02-09 02:42:25"


@pytest.fixture(scope="module")
def edge(spark):
    a = _a(spark, [
        (1, "a1", " MALE ", "1990-06-15", "c"), (2, None, None, None, "c"), (3, "a3", "Unknown", "1970-02-10", "c"),
        (4, "a4", "m", "garbage", "c"), (5, "a5", "f", "2007-02-09", "c"), (6, "a6", "f", "2007-02-10", "c"),
        (7, "a7", "m", "2030-01-01", "c"), (8, "a8", "m", "1960-03-01", "c"), (8, "a8x", "m", "1960-03-01", "c"),
        (None, "an", "f", "1980-12-31", "c"), (9, "a9", "m", "1991-01-01", "c"), (11, "a11", "F", "1988/08/08", "c"),
    ])
    b = _b(spark, [
        (1, "b1", "f", "1980-01-01", None, None), (2, "b2", "F", "1985-02-09", None, None),
        (3, "b3", "Male", None, None, None), (4, "b4", None, "1975-01-01", None, None),
        (5, "b5", None, None, None, None), (6, "b6", None, None, None, None), (7, "b7", None, None, None, None),
        (8, "b8", None, None, None, None), (8, "b8x", None, None, None, None), (None, "bn", None, None, None, None),
        (10, "b10", "f", "1992-02-02", None, None), (11, "b11", None, None, None, None),
    ])
    return a, b


def test_edge_cases(spark, edge):
    a, b = edge
    assert layers.raw_layer(a, b, CLOCK, a_order=ORDER_A, b_order=ORDER_B).count() == 24
    assert layers.matched_pairs(a, b, ORDER_A, ORDER_B).count() == 13
    final = layers.final_layer(a, b, CLOCK, a_order=ORDER_A, b_order=ORDER_B)
    got = sorted(((r["USER_ID"] if r["USER_ID"] is not None else -1), r["NAME"], r["GENDER"], r["AGE"])
                 for r in final.collect())
    assert got == sorted([(1, "a1", "M", 35), (2, "b2", "F", 41), (3, "a3", "O", 55), (5, "a5", "F", 19),
                          (8, "a8", "M", 65), (8, "a8", "M", 65), (8, "a8x", "M", 65), (8, "a8x", "M", 65),
                          (-1, "an", "F", 45)])
    lenient = layers.final_layer(a, b, CLOCK, date_formats=("dash", "slash"))
    assert {r["USER_ID"]: r["AGE"] for r in lenient.collect()}[11] == 37
    no_null = layers.final_layer(a, b, CLOCK, a_order=ORDER_A, b_order=ORDER_B, null_keys_match=False)
    assert no_null.count() == 8 and no_null.where(F.col("USER_ID").isNull()).count() == 0
    left = layers.final_layer(a, b, CLOCK, a_order=ORDER_A, b_order=ORDER_B, name_policy="left")
    assert [r["NAME"] for r in left.where(F.col("USER_ID") == 2).collect()] == [None]


def test_missing_fields(spark, edge):
    a, b = edge
    with pytest.raises(ValueError, match="NAME"):
        layers.final_layer(a.drop("NAME"), b.drop("NAME"), CLOCK, a_order=ORDER_A, b_order=ORDER_B)
    with pytest.raises(ValueError, match="GENDER"):
        layers.raw_layer(a.drop("GENDER"), b.drop("GENDER"), CLOCK, a_order=ORDER_A, b_order=ORDER_B)
    one_side = layers.final_layer(a, b.drop("GENDER", "DOB"), CLOCK, a_order=ORDER_A, b_order=ORDER_B)
    assert one_side.where(F.col("USER_ID") == 2).count() == 0
    both_email = layers.final_layer(a.withColumn("EMAIL", F.lit("x@example.com")), b, CLOCK,
                                    a_order=ORDER_A, b_order=ORDER_B)
    assert both_email.where(F.col("EMAIL") == "x@example.com").count() == both_email.count()


def test_mixed_types_and_nan(spark):
    a = spark.createDataFrame([(1, "a", "m", "1990-01-01", "c", "a.csv", 2)], A_SCHEMA).withColumn("SCORE", F.lit("high"))
    b = spark.createDataFrame([(1, "b", "f", "1990-01-01", "e", "x", "b.xlsx", 2)], B_SCHEMA).withColumn("SCORE", F.lit(float("nan")))
    from twofold.operators.union import union_by_name
    u = union_by_name(a, b)
    assert u.schema["SCORE"].dataType.simpleString() == "string" and u.count() == 2


def test_format_guess_follows_first_value(spark):
    rows = [(1, "a1", "m", "1990/01/02", "c"), (2, "a2", "f", "1991-03-04", "c"), (3, "a3", "m", "1992/05/06", "c")]
    raw = layers.raw_layer(_a(spark, rows), _b(spark, [(9, "b", "m", None, None, None)]),
                           CLOCK, a_order=ORDER_A, b_order=ORDER_B)
    got = {r["USER_ID"]: r["DOB"] for r in raw.collect()}
    assert got == {1: "02-01-1990", 2: None, 3: "06-05-1992", 9: None}
    junk_first = [(1, "a1", "m", "not a date", "c"), (2, "a2", "f", "1991-03-04", "c"), (3, "a3", "m", "1992/05/06", "c")]
    raw = layers.raw_layer(_a(spark, junk_first), _b(spark, [(9, "b", "m", None, None, None)]),
                           CLOCK, a_order=ORDER_A, b_order=ORDER_B)
    got = {r["USER_ID"]: r["DOB"] for r in raw.collect()}
    assert got == {1: None, 2: "04-03-1991", 3: "06-05-1992", 9: None}


def test_date_edge_values(spark):
    from twofold.functions.dates import age_in_years, parse_date_lenient
    df = spark.createDataFrame([("2001-02-30",), ("1500-01-01",), ("2001-2-3",), (" 2004-02-29 ",), ("NA",)], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", parse_date_lenient("t").alias("d")).collect()}
    assert [got[k] for k in ("2001-02-30", "1500-01-01", "NA")] == [None, None, None]
    assert str(got["2001-2-3"]) == "2001-02-03" and str(got[" 2004-02-29 "]) == "2004-02-29"
    import datetime as dt
    born = spark.createDataFrame([(dt.date(2004, 2, 29),)], "d date")
    assert born.select(age_in_years("d", dt.date(2023, 2, 28))).first()[0] == 18
    assert born.select(age_in_years("d", dt.date(2023, 3, 1))).first()[0] == 19
