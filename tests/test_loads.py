"""Sinks, the audited load run, restarts, and streaming jobs: round trips and reruns."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck, rows_of_spark
from twofold.context import RunClock
from twofold.jobs import layers as layer_jobs
from twofold.jobs import loads, streams
from twofold.plans import etl, layers
from twofold.sinks import tables as sinks

CLOCK = RunClock.at("2026-02-09", "2026-02-09 02:42:25")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="twofold-load-")


def test_append_twice_doubles_and_replace_twice_does_not(spark, folder, scratch):
    raw = layer_jobs.raw_layer(spark, folder)
    with pytest.raises(ValueError, match="does not exist"):
        sinks.append_load(raw, "twofold_t.missing_table")
    assert not spark.catalog.tableExists("twofold_t.missing_table")
    sinks.create_or_replace_table(spark, "twofold_t.raw_t", layers.RAW_SCHEMA, scratch + "/raw_t")
    n1 = sinks.append_load(raw.select(*reversed(raw.columns)), "twofold_t.raw_t")
    n2 = sinks.append_load(raw, "twofold_t.raw_t")
    want = rows_of_spark(raw)
    got = rows_of_spark(spark.table("twofold_t.raw_t"))
    assert n1 == n2 == sum(want.values())
    assert got == Counter({k: 2 * v for k, v in want.items()})
    final = layer_jobs.final_layer(spark, folder)
    for _ in range(2):
        sinks.replace_load(final, "twofold_t.final_t", layers.FINAL_SCHEMA, scratch + "/final_t")
    assert rows_of_spark(spark.table("twofold_t.final_t")) == rows_of_spark(final)
    assert spark.table("twofold_t.final_t").schema["LOAD_TIMESTAMP"].dataType.simpleString() == "timestamp_ntz"


def test_conform_rejects_unknown_columns(spark, folder):
    from twofold.operators.rows import conform_to_schema
    df = layer_jobs.final_layer(spark, folder).withColumn("EXTRA", F.lit(1))
    with pytest.raises(ValueError, match="EXTRA"):
        conform_to_schema(df, layers.FINAL_SCHEMA)


def test_partitioned_write_keeps_other_dates(spark, folder, scratch):
    path = scratch + "/parts"
    old = (layer_jobs.raw_layer(spark, folder).limit(5).withColumn("SOURCE", F.lit("A"))
           .withColumn("LOAD_DATE", F.lit("2025-01-01").cast("date")))
    sinks.write_partitioned(old, path, ["SOURCE", "LOAD_DATE"])
    n_raw = layer_jobs.raw_layer(spark, folder).count()
    assert loads.partitioned_raw_write(spark, folder).count() == n_raw
    assert loads.partitioned_raw_write(spark, folder).count() == n_raw
    from twofold.sources.tables import A_ORDER, B_ORDER, source_a, source_b
    new = (layers.raw_layer(source_a(spark, folder), source_b(spark, folder), CLOCK, a_order=A_ORDER,
                            b_order=B_ORDER, source_col="SOURCE")
           .withColumn("LOAD_DATE", F.to_date("LOAD_TIMESTAMP")))
    for _ in range(2):
        sinks.write_partitioned(new, path, ["SOURCE", "LOAD_DATE"])
    back = spark.read.parquet(path)
    dates = Counter(r[0] for r in back.select(F.col("LOAD_DATE").cast("string")).collect())
    assert dates == Counter({"2025-01-01": 5, "2026-02-09": n_raw})


def write_landing_files(folder, scratch):
    """The landing tables as files, written by plain Python."""
    con = duck(folder)
    for path, text in con.execute("select path, string_agg(line || chr(10), '' order by line_no) from csv_lines group by path").fetchall():
        os.makedirs(os.path.dirname(f"{scratch}/{path}"), exist_ok=True)
        with open(f"{scratch}/{path}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    for path, content in con.execute("select path, content from workbooks").fetchall():
        os.makedirs(os.path.dirname(f"{scratch}/{path}"), exist_ok=True)
        with open(f"{scratch}/{path}", "wb") as f:
            f.write(content)


def test_upsert_is_idempotent(spark, folder, scratch):
    first = rows_of_spark(loads.final_upsert_merge(spark, folder))
    name, path = loads.target(spark, "final_merge")
    loads.merge_into(spark, layer_jobs.final_layer(spark, folder), name, path)
    assert rows_of_spark(spark.table(name)) == first


def _landing(folder):
    return f"{folder}/csv_lines.parquet", f"{folder}/workbooks.parquet"


def _targets(scratch, prefix):
    return etl.Targets(raw=f"twofold_t.{prefix}_raw", final=f"twofold_t.{prefix}_final",
                       raw_path=f"{scratch}/{prefix}_raw", final_path=f"{scratch}/{prefix}_final")


def test_append_run_needs_targets(spark, folder, scratch):
    csv, books = _landing(folder)
    t = _targets(scratch, "app")
    with pytest.raises(ValueError, match="missing"):
        etl.run_load(spark, csv, books, t, clock=CLOCK, mode="append")
    assert not spark.catalog.tableExists(t.raw)
    sinks.create_or_replace_table(spark, t.raw, layers.RAW_SCHEMA, t.raw_path)
    sinks.create_or_replace_table(spark, t.final, layers.FINAL_SCHEMA, t.final_path)
    r1 = etl.run_load(spark, csv, books, t, clock=CLOCK, mode="append", name_policy="left")
    etl.run_load(spark, csv, books, t, clock=CLOCK, mode="append", name_policy="left")
    assert spark.table(t.final).count() == 2 * r1.final_rows


def test_appended_rows_are_read_from_the_target(spark, folder):
    first = loads.etl_append_load(spark, folder)
    second = loads.etl_append_load(spark, folder)
    assert rows_of_spark(first) == rows_of_spark(second) and first.count()
    assert not set(first.inputFiles()) & set(second.inputFiles())
    assert all("_final" in f for f in second.inputFiles())


def test_streams_equal_batch_and_survive_reruns(spark, folder):
    raw_batch = rows_of_spark(layer_jobs.raw_layer_explicit_formats(spark, folder))
    final_batch = rows_of_spark(layer_jobs.final_layer_explicit_formats(spark, folder))
    for _ in range(2):
        assert rows_of_spark(streams.streaming_raw_ingest(spark, folder)) == raw_batch
        assert rows_of_spark(streams.streaming_final_upsert(spark, folder)) == final_batch
    a = spark.read.parquet(f"{folder}/partner_a_users.parquet")
    dedup = streams.streaming_dedup_ingest(spark, folder)
    assert dedup.count() == a.select("source_file", "line_no").distinct().count()
    assert rows_of_spark(dedup) == Counter(set(rows_of_spark(a, dedup.columns)))


def test_incremental_ingest_each_file_once(spark, folder):
    staged = streams.incremental_landing_ingest(spark, folder)
    again = streams.incremental_landing_ingest(spark, folder)
    assert rows_of_spark(staged) == rows_of_spark(again)
    keys = staged.groupBy("path", "line_no").count()
    assert keys.where(F.col("count") > 1).count() == 0


@pytest.mark.parametrize("name,job", [("final_upsert_merge", loads.final_upsert_merge),
                                      ("final_history_scd2", loads.final_history_scd2),
                                      ("daily_intake_counts", streams.daily_intake_counts)])
def test_target_jobs_match_reference(spark, name, job):
    from tests.helpers import assert_same_rows, duck
    from twofold.jobs import report_sql
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert_same_rows(job(spark, folder), duck(folder), getattr(report_sql, name.upper() + "_SQL"))


def test_one_run_ingests_all_waiting_files(spark, folder, scratch, monkeypatch):
    # Twenty one-line exports, made up for the test.
    lines = spark.range(20).select(
        F.format_string("export_%d.csv", "id").alias("path"), F.explode(F.array(
            F.struct(F.lit(1).cast("bigint").alias("line_no"), F.lit("USER_ID,NAME").alias("line")),
            F.struct(F.lit(2).cast("bigint").alias("line_no"), F.format_string("%d,Ann", "id").alias("line")))).alias("l"),
        F.lit("2025-01-05").cast("timestamp").alias("modification_time"))
    lines.select("path", "l.*", "modification_time").write.parquet(f"{scratch}/many/csv_lines.parquet")
    spark.read.parquet(f"{folder}/workbooks.parquet").limit(0).write.parquet(f"{scratch}/many/workbooks.parquet")
    once, files = streams.incremental.ingest_once, []
    monkeypatch.setattr(streams.incremental, "ingest_once", lambda *args: files.append(once(*args)) or files[-1])
    assert streams.incremental_landing_ingest(spark, f"{scratch}/many").count() == 20
    assert files == [20, 0]


def test_loaded_row_counts_are_those_of_the_layers(spark, folder):
    want = {"RAW": layer_jobs.raw_layer(spark, folder).count(), "FINAL": layer_jobs.final_layer(spark, folder).count()}
    assert {r.target: r.rows for r in loads.loaded_row_counts(spark, folder).collect()} == want
