"""Month-by-month loads, replacements that are stopped, and sources with different columns."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of_spark
from twofold.context import RunClock
from twofold.functions.dates import DEFAULT_FORMATS
from twofold.plans import catch_up, etl, layers
from twofold.sinks import tables as sinks
from twofold.streaming import streams
from twofold.streaming.landing import IngestTables

CLOCK = RunClock.at("2026-02-09", "2026-02-09 02:42:25")


@pytest.fixture(scope="module")
def landing(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return spark.read.parquet(f"{folder}/csv_lines.parquet"), spark.read.parquet(f"{folder}/workbooks.parquet")


def catch_up_tables():
    names = [f"twofold_t.{x}_{uuid.uuid4().hex[:8]}" for x in ("raw", "final", "runs", "staging", "files", "bad_lines", "bad_books")]
    return catch_up.CatchUpTables(*names[:3], IngestTables(*names[3:], folder=tempfile.mkdtemp(prefix="twofold-catch-up-")))


def test_monthly_runs_over_sessions_equal_one_load(spark, landing, monkeypatch):
    tables = catch_up_tables()
    assert catch_up.catch_up(spark, *landing, tables, CLOCK, max_runs=1) == 1
    for name in (tables.raw, tables.final, tables.runs, tables.ingest.staging, tables.ingest.log):
        spark.sql(f"DROP TABLE {name}")  # a new session's catalog may not know them; their files stay

    # The next run dies between its two targets.
    build = catch_up.new_pairs

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(catch_up, "new_pairs", stop)
    with pytest.raises(RuntimeError):
        catch_up.catch_up(spark, *landing, tables, CLOCK)
    monkeypatch.setattr(catch_up, "new_pairs", build)
    assert catch_up.catch_up(spark, *landing, tables, CLOCK) > 0
    assert catch_up.catch_up(spark, *landing, tables, CLOCK) == 0

    a, b, *_ = etl.scan_sources(*landing)
    a, b = a.drop("PATH", "LINE_NO"), b.drop("PATH", "ROW_NO")
    raw, final = (rows_of_spark(build(a, b, CLOCK, date_formats=DEFAULT_FORMATS)) for build in (layers.raw_layer, layers.final_layer))
    assert rows_of_spark(spark.table(tables.raw).drop("batch_id")) == raw
    assert rows_of_spark(spark.table(tables.final).drop("batch_id")) == final
    runs = spark.table(tables.runs).orderBy("month").collect()
    assert (runs[-1].raw_total, runs[-1].final_total) == (sum(raw.values()), sum(final.values()))
    assert (sum(r.raw_rows for r in runs), sum(r.final_rows for r in runs)) == (sum(raw.values()), sum(final.values()))
    assert sum(r.files for r in runs) == landing[0].select("path").distinct().count() + landing[1].count()
    assert len({r.month for r in runs}) == len(runs) > 1


def test_all_waiting_months_are_scanned_in_one_pass(spark, monkeypatch):
    # Made-up exports of three months; a workbook that cannot be read is the only file of a fourth.
    csv_lines = spark.createDataFrame(
        [(f"{m}.csv", i, line, f"2025-0{m}-05 00:00:00") for m in (1, 2, 4) for i, line in enumerate(["USER_ID,NAME", f"{m},Ann", "x,Bad"], 1)],
        "path string, line_no long, line string, at string").selectExpr("path", "line_no", "line", "timestamp(at) modification_time")
    books = spark.createDataFrame([("3.xlsx", b"not a workbook", "2025-03-05 00:00:00")], "path string, content binary, at string").selectExpr(
        "path", "timestamp(at) modification_time", "14L length", "content")
    tables, scan, scans = catch_up_tables(), catch_up.ingest_once, []
    monkeypatch.setattr(catch_up, "ingest_once", lambda *args, **options: scans.append(scan(*args, **options)) or scans[-1])
    assert catch_up.catch_up(spark, csv_lines, books, tables, CLOCK) == 4
    assert scans == [4, 0]
    runs = spark.table(tables.runs).orderBy("month").collect()
    assert [(r.month.month, r.files, r.raw_rows, r.raw_total) for r in runs] == [(1, 1, 1, 1), (2, 1, 1, 2), (3, 1, 0, 2), (4, 1, 1, 3)]
    assert {(r.path, r.batch_id) for r in spark.table(tables.ingest.csv_quarantine).collect()} == {("1.csv", 1), ("2.csv", 2), ("4.csv", 4)}
    assert [(r.path, r.batch_id) for r in spark.table(tables.ingest.workbook_quarantine).collect()] == [("3.xlsx", 3)]


def test_a_stopped_replacement_leaves_the_old_rows(spark):
    path, name = f"{tempfile.mkdtemp(prefix='twofold-safe-')}/t", f"twofold_t.safe_{uuid.uuid4().hex[:8]}"
    old, new = spark.range(20), spark.range(100, 300, numPartitions=4)
    sinks.replace_load(old, name, old.schema, path)
    stopping = new.select(F.when(F.col("id") == 299, F.raise_error(F.lit("stopped")).cast("bigint")).otherwise(F.col("id")).alias("id"))
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            sinks.replace_load(stopping, name, old.schema, path)
        assert rows_of_spark(spark.table(name)) == rows_of_spark(old)
    before = spark.table(name)
    assert sinks.replace_load(new, name, old.schema, path) == 200
    assert rows_of_spark(before) == rows_of_spark(old)  # readers of the old rows can finish until the next replacement
    assert sinks.replace_load(new, name, old.schema, path) == 200
    assert rows_of_spark(spark.table(name)) == rows_of_spark(new)
    spark.sql(f"DROP TABLE {name}")
    assert sinks.attach_table(spark, name, path) and rows_of_spark(spark.table(name)) == rows_of_spark(new)
    # A table may be replaced by what is read from itself.
    sinks.replace_load(spark.table(name).where("id < 110"), name, old.schema, path)
    assert spark.table(name).count() == 10


def test_an_empty_replacement_discards_old_rows_and_columns(spark):
    name = f"twofold_t.empty_{uuid.uuid4().hex[:8]}"
    sinks.replace_load(spark.range(5), name, spark.range(1).schema)
    sinks.create_or_replace_table(spark, name, layers.FINAL_SCHEMA)
    assert spark.table(name).isEmpty() and spark.table(name).schema == layers.FINAL_SCHEMA


def test_each_field_comes_from_the_source_that_has_it(spark, landing):
    a, b, *_ = etl.scan_sources(*landing)
    scratch = tempfile.mkdtemp(prefix="twofold-split-")
    tag = uuid.uuid4().hex[:8]
    targets = etl.Targets(f"twofold_t.raw_{tag}", f"twofold_t.final_{tag}", f"{scratch}/raw", f"{scratch}/final")
    etl.load_sources(spark, a.drop("GENDER"), b.drop("NAME", "DOB"), targets, CLOCK, date_formats=DEFAULT_FORMATS)
    kept = spark.table(targets.final)
    blank = lambda df, *names: df.withColumns({n: F.lit(None).cast("string") for n in names}).drop("PATH", "LINE_NO", "ROW_NO")
    want = layers.final_layer(blank(a, "GENDER"), blank(b, "NAME", "DOB"), CLOCK, date_formats=DEFAULT_FORMATS)
    assert rows_of_spark(kept) == rows_of_spark(want) and kept.count()
    assert spark.table(targets.raw).count() == a.count() + b.count()
    with pytest.raises(ValueError, match="NAME"):
        etl.load_sources(spark, a.drop("NAME"), b.drop("NAME"), targets, CLOCK)
    assert rows_of_spark(spark.table(targets.final)) == rows_of_spark(want)


def test_columns_that_no_file_has_are_left_to_the_other_source(spark):
    a, b = (spark.createDataFrame([], "USER_ID long, NAME string, GENDER string, DOB string") for _ in "ab")
    left, right = etl.present_columns(a, b, {"USER_ID", "NAME", "DOB"}, {"USER_ID", "GENDER", "DOB"})
    assert (left.columns, right.columns) == (["USER_ID", "NAME", "DOB"], ["USER_ID", "GENDER", "DOB"])
    with pytest.raises(ValueError, match="NAME"):
        etl.present_columns(a, b, {"USER_ID"}, {"USER_ID", "DOB"})


def test_final_stream_makes_late_pairs_and_keeps_no_rows_in_memory(spark):
    # Made-up people; the first trigger has A's user 1 only, and pairs arrive later, over a restart too.
    folder = tempfile.mkdtemp(prefix="twofold-final-stream-")

    def arrive(source, part, *people):
        columns = "USER_ID long, NAME string, GENDER string, DOB string, " + ("CITY string" if source == "a" else "EMAIL string, COUNTRY string")
        rows = [(key, name, "f", dob, *("x" if source == "a" else "xy")) for key, name, dob in people]
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{folder}/{source}/{part}")

    def run():
        query = streams.final_upsert(spark, f"{folder}/a/*", f"{folder}/b/*", f"{folder}/target", f"{folder}/checkpoint", CLOCK, 1)
        streams.run_until_caught_up(query)
        assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)
        a, b = (spark.read.parquet(f"{folder}/{source}/*") for source in "ab")
        want = rows_of_spark(layers.final_layer(a, b, CLOCK, date_formats=DEFAULT_FORMATS))
        assert rows_of_spark(streams.read_final_target(spark, f"{folder}/target")) == want
        return sum(want.values())

    arrive("a", 1, (1, "Ann", "1980-01-02"))
    arrive("b", 1, (2, "Bea", "1990-01-02"), (None, "Cy", "1970-01-02"))
    arrive("a", 2, (2, None, None), (None, "Di", None), (None, "Di", None))
    assert run() == 3
    arrive("b", 2, (1, "Anna", None), (None, "Ed", "2020-01-02"), (2, "Bea", "1990-01-02"))
    assert run() == 5
    assert run() == 5
