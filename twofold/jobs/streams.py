"""Streaming and incremental jobs; state and targets live in the shared workspace.

Each job keeps its checkpoint and target in a folder named after the input
folder, so rerunning a job resumes from its checkpoint: already processed
input is not processed again, and the result read back is unchanged.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from twofold.context import PINNED_CLOCK, ensure_checkpoint_dir, workspace
from twofold.jobs.loads import DATABASE
from twofold.operators.headers import normalize_headers
from twofold.plans import catch_up
from twofold.plans.matching import all_records
from twofold.plans.refresh import RefreshTables, refresh_final
from twofold.sources.tables import partner_a, partner_b, read_table
from twofold.streaming import landing as incremental
from twofold.streaming import streams


# Part of every state folder name: raise it when a job's output changes, so
# reruns start from fresh state instead of resuming an older job's.
STATE_VERSION = "5"


def _paths(spark: SparkSession, job: str, folder: str) -> tuple[str, str]:
    ensure_checkpoint_dir(spark)
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    base = workspace(spark, "streams", job, f"{tag}-v{STATE_VERSION}")
    return base + "/target", base + "/checkpoint"


def _table(folder: str, name: str) -> str:
    """A glob matching exactly the table's file: file streams read folders or globs."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def streaming_raw_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Partner rows cleaned into the RAW target as a stream; the target read back."""
    target, ckpt = _paths(spark, "raw_ingest", folder)
    q = streams.raw_ingest(spark, _table(folder, "partner_a_users"), _table(folder, "partner_b_users"),
                           target, ckpt, PINNED_CLOCK)
    streams.run_until_caught_up(q)
    return spark.read.parquet(target)


def streaming_dedup_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Partner A's stream without re-sent copies; the deduplicated table read back."""
    target, ckpt = _paths(spark, "dedup_ingest", folder)
    streams.run_until_caught_up(streams.dedup_ingest(spark, _table(folder, "partner_a_users"), target, ckpt))
    return spark.read.parquet(target).drop("batch_id")


def streaming_final_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """FINAL kept current from both partner streams; the target read back."""
    target, ckpt = _paths(spark, "final_upsert", folder)
    q = streams.final_upsert(spark, _table(folder, "partner_a_users"), _table(folder, "partner_b_users"),
                             target, ckpt, PINNED_CLOCK)
    streams.run_until_caught_up(q)
    return streams.read_final_target(spark, target)


def daily_intake_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving rows, files and late rows per arrival day and source, maintained as a stream."""
    target, ckpt = _paths(spark, "daily_intake", folder)
    q = streams.daily_intake(spark, _table(folder, "partner_a_users"), _table(folder, "partner_b_users"),
                             target, ckpt)
    streams.run_until_caught_up(q)
    return spark.read.parquet(target)


def late_row_drop_windowed(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts by extract time with a 7-day lateness bound; the counts table read back."""
    target, ckpt = _paths(spark, "windowed_counts", folder)
    q = streams.windowed_counts(spark, _table(folder, "partner_a_users"), _table(folder, "partner_b_users"),
                                target, ckpt)
    streams.run_until_caught_up(q)
    return spark.read.parquet(target)


def incremental_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The landing files that no earlier run staged, each staged exactly once; staging read back."""
    ensure_checkpoint_dir(spark)
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12] + f"_v{STATE_VERSION}"
    prefix = f"{DATABASE}.ingest_{tag}"
    tables = incremental.IngestTables(staging=f"{prefix}_staging", log=f"{prefix}_log",
                                      csv_quarantine=f"{prefix}_csv_quarantine",
                                      workbook_quarantine=f"{prefix}_workbook_quarantine",
                                      folder=workspace(spark, "ingest", tag))
    csv_lines, books = read_table(spark, folder, "csv_lines"), read_table(spark, folder, "workbooks")
    incremental.ingest_all(spark, csv_lines, books, tables)
    return incremental.staged_rows(spark, tables)


def landing_catch_up_load(spark: SparkSession, folder: str, max_runs: int | None = None) -> DataFrame:
    """New landing files loaded month by month into the targets that earlier sessions left; the run log read back."""
    ensure_checkpoint_dir(spark)
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12] + f"_v{STATE_VERSION}"
    prefix = f"{DATABASE}.catch_up_{tag}"
    staged = incremental.IngestTables(staging=f"{prefix}_staging", log=f"{prefix}_files", csv_quarantine=f"{prefix}_csv_quarantine",
                                      workbook_quarantine=f"{prefix}_workbook_quarantine", folder=workspace(spark, "catch-up", tag))
    tables = catch_up.CatchUpTables(raw=f"{prefix}_raw", final=f"{prefix}_final", runs=f"{prefix}_runs", ingest=staged)
    csv_lines, books = read_table(spark, folder, "csv_lines"), read_table(spark, folder, "workbooks")
    catch_up.catch_up(spark, csv_lines, books, tables, PINNED_CLOCK, max_runs)
    return spark.table(tables.runs).drop("batch_id")


def update_files_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Both partners' extracts, then their update files, applied to the stored records; FINAL read back."""
    ensure_checkpoint_dir(spark)
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12] + f"_v{STATE_VERSION}"
    prefix = f"{DATABASE}.refresh_{tag}"
    tables = RefreshTables(f"{prefix}_a", f"{prefix}_b", f"{prefix}_final", workspace(spark, "refresh", tag))
    records = all_records(partner_a(spark, folder), partner_b(spark, folder), normalize_headers(read_table(spark, folder, "partner_updates")))
    refresh_final(records.where("not PLACE.update"), tables, PINNED_CLOCK)
    refresh_final(records, tables, PINNED_CLOCK)
    return spark.table(tables.final)
