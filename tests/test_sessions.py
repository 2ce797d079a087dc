"""Targets, audit records and joins across sessions and on heavy keys."""

import pytest
from pyspark.sql import functions as F

from twofold.context import PINNED_CLOCK
from twofold.operators.joins import equi_join
from twofold.plans import etl
from twofold.plans.analytics import birthday_in
from twofold.sinks.tables import append_load, attach_table, replace_load


def test_a_table_unknown_to_the_catalog_is_taken_over(spark, tmp_path):
    path, rows = str(tmp_path / "t"), spark.range(3)
    replace_load(rows, "kept_rows", rows.schema, path)
    spark.sql("DROP TABLE kept_rows")  # as a new session sees it: only the files remain
    assert attach_table(spark, "kept_rows", path)
    append_load(rows, "kept_rows")
    assert spark.table("kept_rows").count() == 6
    assert not attach_table(spark, "no_rows", str(tmp_path / "none"))
    spark.sql("DROP TABLE kept_rows")


def test_keys_heavy_on_either_side_and_null_keys_give_all_pairs(spark):
    left = [(k, i) for i, k in enumerate([None] * 30 + [1] * 40 + [2] * 2 + list(range(3, 60)))]
    right = [(k, i) for i, k in enumerate([None] * 20 + [1] * 3 + [2] * 50 + list(range(30, 90)))]
    want = sorted((a, b) for k, a in left for q, b in right if k == q)
    l, r = spark.createDataFrame(left, "k long, a long"), spark.createDataFrame(right, "q long, b long")
    for rows in (0, 75, 10_000):  # salted, one side broadcast, either side broadcast
        got = equi_join(l, r, "k", "q", share=0.1, min_rows=10, broadcast_rows=rows, rows_per_salt=10)
        assert sorted((x.a, x.b) for x in got.collect()) == want


def test_names_come_from_the_source_that_has_them(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/csv_lines.parquet")
    unnamed = lines.withColumn("line", F.when(F.col("line_no") == 1, F.regexp_replace("line", "(?i)name", "title")).otherwise(F.col("line")))
    books = spark.read.parquet(f"{sf001}/workbooks.parquet")
    tables = etl.Targets(*(f"one_source_{x}" for x in ("raw", "final")), *(str(tmp_path / x) for x in ("raw", "final")),
                         "one_source_rejects", str(tmp_path / "rejects"))
    with pytest.raises(ValueError, match="NAME"):
        etl.run_load(spark, unnamed, books.limit(0), tables, clock=PINNED_CLOCK)
    with pytest.raises(ValueError, match="missing"):
        etl.run_load(spark, unnamed, books, tables, clock=PINNED_CLOCK, mode="append")
    assert not list(tmp_path.iterdir())
    etl.run_load(spark, unnamed, books, tables, clock=PINNED_CLOCK, name_policy="left")
    final = spark.table(tables.final)
    assert final.count() and not final.where("NAME is not null").isEmpty()


def test_a_leap_day_birthday_is_kept_on_the_first_of_march(spark):
    days = spark.createDataFrame([("2008-02-29",), ("2009-03-01",), ("2009-02-28",)], "d string").select(F.to_date("d").alias("d"))
    assert [str(r[0]) for r in days.select(birthday_in(F.col("d"), 19)).collect()] == ["2027-03-01", "2028-03-01", "2028-02-28"]


def test_rows_with_many_pairs_each_are_dealt_over_the_tasks(spark):
    # Rows without a key, all in one partition of either side; the side with fewer rows is broadcast.
    for n, m in ((200, 60), (60, 200)):
        l = spark.range(n, numPartitions=1).selectExpr("cast(null as bigint) k", "id x")
        r = spark.range(m, numPartitions=1).selectExpr("cast(null as bigint) q", "id y")
        got = equi_join(l, r, "k", "q", min_rows=10, broadcast_rows=60)
        assert sorted(got.select("x", "y").collect()) == [(x, y) for x in range(n) for y in range(m)]
        assert got.select(F.spark_partition_id()).distinct().count() > 1
