"""People erased from stored tables, on a few made-up users; also when a run is stopped between two tables."""

from __future__ import annotations

import pytest

from twofold.plans import erasure

A = "USER_ID long, NAME string, DOB string"
B = A + ", EMAIL string"


@pytest.fixture
def tables(spark, tmp_path):
    # Invented people.  Ids 20, 21 and 22 are one person, linked through 21; 99 is a shared account.
    a = [(20, "Ann Lee", "1990-01-02"), (20, "Ann Lee", "1990-01-02"), (7, "Bo Ray", "1980-05-05"), (None, "LEE, ann", "1990/1/2"), (None, None, None)]
    a += [(99, "Ann  Lee", "1990-01-02"), *[(99, "Cy Poe", "1970-01-01")] * 4] + [(1000 + i, f"Other {i}", None) for i in range(300)]
    b = [(20, "Ann Lee", None, "ann@example.com"), (21, "ANN LEE", None, " Ann@example.com"), (21, "Ann Ray", None, "ray@example.com"),
         (22, "ann ray", "1991-01-01", "ray@example.com"), (7, "Bo Ray", None, "ray@example.com"), (99, "Ann Lee", None, "ann@example.com"), (None, "Ann Lee", None, "ann@example.com")]
    rows = {"a": (a, A), "b": (b, B), "updates": ([(22, "x", None), (7, "x", None), (None, "x", None)], A), "final": ([(20, "Ann Lee", None), (30, "Di", None)], A)}
    made = erasure.UserTables(str(tmp_path), *(f"erasure_test.{x}" for x in rows))
    for name, (values, schema) in rows.items():
        df = spark.createDataFrame(values, schema)
        for _ in range(2):  # leaves an old copy behind
            erasure.replace_load(df, f"erasure_test.{name}", df.schema, made.path(name))
    return made


REPORT = {(20, 3, 2, 4, 1, 1, 2), (30, 1, 0, 0, 0, 1, 0)}


def left(spark, tables):
    """The ids in the tables and in every file below their folders."""
    names = {x: f"erasure_test.{x}" for x in ("a", "b", "updates", "final")}
    current = {k: sorted((r.USER_ID for r in spark.table(v).collect() if (r.USER_ID or 0) < 1000), key=str) for k, v in names.items()}
    files = {r.USER_ID for v in names.values() for slot in "ab" for r in spark.read.parquet(f"{tables.path(v)}.{slot}").collect()}
    return current, files


def asked(spark):
    return spark.createDataFrame([(20,), (22,), (30,), (99,), (None,), (20,)], "USER_ID long")


def check_erased(spark, tables):
    current, files = left(spark, tables)
    assert current == {"a": [7, 99, 99, 99, 99, 99, None, None], "b": [7, 99, None], "updates": [7, None], "final": []}
    assert not files & {20, 21, 22, 30}


def test_all_ids_of_a_person_are_erased(spark, tables):
    assert {tuple(r) for r in erasure.erase(spark, tables, asked(spark)).collect()} == REPORT
    check_erased(spark, tables)
    again = erasure.erase(spark, tables, asked(spark)).collect()
    assert all(sum(r[2:6]) == 0 for r in again)
    check_erased(spark, tables)


def test_a_stopped_run_is_finished_by_the_next(spark, tables, monkeypatch):
    replace = erasure.replace_load

    def stopping(df, name, *rest):
        if name == tables.updates:
            raise RuntimeError("stopped")
        return replace(df, name, *rest)

    monkeypatch.setattr(erasure, "replace_load", stopping)
    with pytest.raises(RuntimeError):
        erasure.erase(spark, tables, asked(spark))
    monkeypatch.undo()
    assert {tuple(r) for r in erasure.erase(spark, tables, asked(spark)).collect()} == REPORT
    check_erased(spark, tables)
