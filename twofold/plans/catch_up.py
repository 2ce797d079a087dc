"""A load that adds only what is new: landing files since the last run, and the pairs they complete.

All waiting files are scanned in one pass and staged, each month as a batch.
Each run takes the next month and appends to RAW its rows, and to FINAL the
pairs with at least one new row.  Old rows are never paired with old ones again,
so after the last run the targets hold what one load of all files would give.

Everything that a run writes lies in a partition of its own, and its row in the
run log comes last.  A run that dies is therefore repeated by the next one,
over the same partitions: no file is lost or loaded twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.context import RunClock
from twofold.functions.dates import DEFAULT_FORMATS
from twofold.plans import layers
from twofold.plans.runlog import utc_day
from twofold.sinks.tables import attach_table
from twofold.streaming.landing import IngestTables, ingest_once, write_one_batch


@dataclass(frozen=True)
class CatchUpTables:
    """The targets, the run log and the staging tables, all kept below ``ingest.folder``."""

    raw: str
    final: str
    runs: str
    ingest: IngestTables


def _sources(spark: SparkSession, tables: CatchUpTables) -> tuple[DataFrame, DataFrame]:
    attach_table(spark, tables.ingest.staging, tables.ingest.path(tables.ingest.staging))
    rows = spark.table(tables.ingest.staging)
    a = rows.where("source = 'A'").select("USER_ID", "NAME", "GENDER", "DOB", "CITY", "batch_id")
    b = rows.where("source = 'B'").select("USER_ID", "NAME", "GENDER", "DOB", "EMAIL", "COUNTRY", "batch_id")
    return a, b


def completed_pairs(a: DataFrame, b: DataFrame, batch_id: int, pairs: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """What ``pairs`` makes of the pairs that batch ``batch_id`` completes: new rows with all, then old with new."""
    old, new = F.col("batch_id") < batch_id, F.col("batch_id") == batch_id
    return pairs(a.where(new).drop("batch_id"), b.where(old | new).drop("batch_id")).unionByName(
        pairs(a.where(old).drop("batch_id"), b.where(new).drop("batch_id")))


def new_pairs(a: DataFrame, b: DataFrame, batch_id: int, clock: RunClock, date_formats: tuple[str, ...] = DEFAULT_FORMATS) -> DataFrame:
    """FINAL rows of the pairs that batch ``batch_id`` completes."""
    return completed_pairs(a, b, batch_id, lambda left, right: layers.final_layer(left, right, clock, date_formats=date_formats))


def load_batch(spark: SparkSession, tables: CatchUpTables, batch_id: int, clock: RunClock) -> None:
    """Load one staged batch into both targets and log the run."""
    a, b = _sources(spark, tables)
    mine = F.col("batch_id") == batch_id
    raw = layers.raw_layer(a.where(mine).drop("batch_id"), b.where(mine).drop("batch_id"), clock, date_formats=DEFAULT_FORMATS)
    totals = []
    for name, rows in ((tables.raw, raw), (tables.final, new_pairs(a, b, batch_id, clock))):
        write_one_batch(rows, name, tables.ingest.path(name), batch_id)
        loaded = spark.table(name)
        totals.append(loaded.agg(F.count_if(mine), F.count("*")).first())
    (raw_rows, raw_total), (final_rows, final_total) = totals
    files = spark.table(tables.ingest.log).where(mine)
    run = files.agg(F.trunc(utc_day(F.min("modification_time")), "month").alias("month"), F.count("*").alias("files")).select(
        "month", "files", *(F.lit(n).cast("bigint").alias(name) for n, name in (
            (raw_rows, "raw_rows"), (final_rows, "final_rows"), (raw_total, "raw_total"), (final_total, "final_total"))))
    write_one_batch(run, tables.runs, tables.ingest.path(tables.runs), batch_id)


def catch_up(spark: SparkSession, csv_lines: DataFrame, workbook_files: DataFrame, tables: CatchUpTables,
             clock: RunClock | None = None, max_runs: int | None = None) -> int:
    """Load the landing area month by month until nothing is pending; returns the number of runs.

    A month is that of the file's time, in UTC.  Files of a month that was
    loaded already make up a batch of their own.
    """
    clock = clock or RunClock.now()
    runs = 0
    while max_runs is None or runs < max_runs:
        staged = _batches(spark, tables.ingest.log, tables.ingest.path(tables.ingest.log))
        pending = staged - _batches(spark, tables.runs, tables.ingest.path(tables.runs))
        if not pending:
            if not ingest_once(spark, csv_lines, workbook_files, tables.ingest, by_month=True):
                break
            continue
        load_batch(spark, tables, min(pending), clock)
        runs += 1
    return runs


def _batches(spark: SparkSession, table: str, path: str | None) -> set[int]:
    """Numbers of the batches that a log has, one for each run."""
    if not attach_table(spark, table, path):
        return set()
    return {r.batch_id for r in spark.table(table).select("batch_id").distinct().collect()}
