"""Column-rule, operator and report jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.helpers import duck
from twofold.jobs import report_sql as sql, reports


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_profile(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duck(folder)
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in reports.column_profile(spark, folder).collect()}
    for table in ("partner_a_users", "partner_b_users"):
        cols = con.execute(f"DESCRIBE SELECT * FROM {table}").fetchall()
        for name, typ, *_ in cols:
            text = typ == "VARCHAR"
            lengths = (f"min(length({name})), max(length({name}))" if text else "NULL, NULL")
            want = con.execute(f"SELECT count(*), count(*) - count({name}), count(DISTINCT {name}), {lengths} "
                               f"FROM {table}").fetchone()
            assert got[(table, name)] == tuple(want), (table, name)


def test_date_format_census(spark, sf01):
    import datetime as dt
    import re
    from twofold.functions.text import MISSING_TOKENS
    shapes = [("ymd_dash", r"(\d{4})-(\d{1,2})-(\d{1,2})", (0, 1, 2)), ("ymd_slash", r"(\d{4})/(\d{1,2})/(\d{1,2})", (0, 1, 2)),
              ("dmy_dash", r"(\d{1,2})-(\d{1,2})-(\d{4})", (2, 1, 0)), ("dmy_dot", r"(\d{1,2})\.(\d{1,2})\.(\d{4})", (2, 1, 0)),
              ("ymd_time", r"(\d{4})-(\d{1,2})-(\d{1,2}) \d{2}:\d{2}:\d{2}", (0, 1, 2))]
    want = {}
    con = duck(sf01)
    for src, table in (("A", "partner_a_users"), ("B", "partner_b_users")):
        for (dob,) in con.execute(f"SELECT dob FROM {table}").fetchall():
            t = dob.strip() if dob is not None else None
            shape, valid = "other", 0
            if t is None or t in MISSING_TOKENS:
                shape = "missing"
            else:
                for name, rx, order in shapes:
                    m = re.fullmatch(rx, t, flags=re.ASCII)
                    if m:
                        shape = name
                        y, mo, d = (int(m.group(i + 1)) for i in order)
                        try:
                            valid = int(1677 <= y <= 2262 and dt.date(y, mo, d) is not None)
                        except ValueError:
                            valid = 0
                        break
            rec = want.setdefault((src, shape), [0, 0])
            rec[0] += 1
            rec[1] += valid
    got = {(r["source"], r["shape"]): [r["rows"], r["valid"]] for r in reports.date_format_census(spark, sf01).collect()}
    assert got == want


def test_layer_consistency_check_counts_every_breach(spark):
    from twofold.plans import analytics
    a = spark.createDataFrame([(1,), (2,)], "USER_ID bigint")
    b = spark.createDataFrame([(1,), (3,)], "USER_ID bigint")
    raw = spark.createDataFrame([(1, "M", "01-01-1990"), (2, "X", None), (3, "F", None)], "USER_ID bigint, GENDER string, DOB string")
    final = spark.createDataFrame(
        [(1, "M", "01-01-1990", 36), (1, None, "02-02-1991", 18), (3, "F", None, None)], "USER_ID bigint, GENDER string, DOB string, AGE bigint")
    got = {r.check_name: r.failing_rows for r in analytics.layer_consistency_check(raw, final, a, b).collect()}
    # One row of the sources is missing in RAW; user 3 is not in partner A.
    assert got == {"raw_count": 1, "gender_domain": 2, "final_age": 2, "final_keys": 1, "dob_agreement": 1}


def test_layer_consistency_check_of_given_tables(spark, odd):
    assert all(r.passed and r.failing_rows == 0 for r in reports.layer_consistency_check(spark, odd).collect())


def test_reports_on_empty_tables_count_zero(spark):
    from twofold.plans.keys import key_overlap_summary
    from twofold.plans.profiles import source_validation_report
    columns = "USER_ID long, NAME string, GENDER string, DOB string, CITY string, EMAIL string, COUNTRY string"
    a, b = (spark.createDataFrame([], columns) for _ in "AB")
    assert sorted(tuple(r) for r in key_overlap_summary(a, b).collect()) == [(x, 0, 0, 0) for x in ("a_only", "b_only", "both", "null_key")]
    assert sorted(tuple(r) for r in source_validation_report(a, b).collect()) == [(x, *[0] * 6) for x in "AB"]


def test_missing_value_tokens_count_whatever_surrounds_them(spark):
    from twofold.functions.text import email_key, name_key, name_words
    rows = spark.createDataFrame([(" NA ",), ("null\t",), (" Ann  LEE",), ("Lee, Ann",), (",",)], "x string")
    assert [tuple(r) for r in rows.select(email_key("x"), name_key("x"), name_words("x")).collect()] == [
        (None, None, None), (None, None, None), ("ann  lee", "ann lee", "ann lee"), ("lee, ann", "lee, ann", "ann lee"), (",", ",", None)]
