"""Reports over the stage log of earlier load runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def utc_day(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def load_log_summary(log: DataFrame) -> DataFrame:
    """One row per run: span, outcome, failing stage, files read and reported row counts."""
    crit = F.col("level") == "CRITICAL"

    def stage_rows(stage: str) -> F.Column:
        return F.max_by(F.when(F.col("stage") == stage, F.col("row_count")),
                        F.when(F.col("stage") == stage, F.col("log_id")))

    runs = log.groupBy("run_id").agg(
        F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at"),
        F.max(crit.cast("int")).alias("failed"),
        F.min(F.when(crit, F.struct("logged_at", "log_id", "stage"))).alias("first_crit"),
        F.countDistinct(F.when(F.col("stage") == "extract", F.col("source_path"))).alias("files"),
        stage_rows("raw").alias("raw_rows"), stage_rows("final").alias("final_rows"),
        stage_rows("load").alias("load_rows"),
    )
    return runs.select(
        "run_id", "started_at", "ended_at",
        ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6)).alias("duration_seconds"),
        F.when(F.col("failed") == 1, F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
        F.col("first_crit")["stage"].alias("failed_stage"),
        F.col("files").cast("bigint").alias("files"), "raw_rows", "final_rows", "load_rows",
    )


def run_outcomes(log: DataFrame) -> DataFrame:
    """Per run: start time, whether it failed, and its earliest CRITICAL event."""
    crit = F.col("level") == "CRITICAL"
    return log.groupBy("run_id").agg(
        F.min("logged_at").alias("started_at"),
        F.max(crit.cast("int")).alias("failed"),
        F.min(F.when(crit, F.struct("logged_at", "log_id", "stage", "message"))).alias("c"),
    )


def failed_run_report(log: DataFrame) -> DataFrame:
    """Failed runs with their first CRITICAL event and the run that next succeeded.

    The next successful run is found the same day by an equi-join on the UTC
    day, and otherwise from the first successful run of the next day that has
    one; the day-level table holds one row per calendar day, so its ordered
    window stays small whatever the log's size.
    """
    runs = run_outcomes(log)
    failed = runs.where(F.col("failed") == 1).select(
        "run_id", F.col("c")["logged_at"].alias("failed_at"), F.col("c")["stage"].alias("stage"),
        F.col("c")["message"].alias("message")).withColumn("day", utc_day(F.col("failed_at")))
    ok = runs.where(F.col("failed") == 0).select(
        F.col("run_id").alias("ok_run"), F.col("started_at").alias("ok_start")).withColumn("day", utc_day(F.col("ok_start")))
    same_day = (failed.join(ok, "day").where(F.col("ok_start") > F.col("failed_at"))
                .groupBy("run_id").agg(F.min(F.struct("ok_start", "ok_run")).alias("s")))
    first_per_day = ok.groupBy("day").agg(F.min(F.struct("ok_start", "ok_run")).alias("s"))
    days = (first_per_day.select("day", "s")
            .unionByName(failed.select("day").distinct().withColumn("s", F.lit(None).cast(first_per_day.schema["s"].dataType))))
    w = Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    next_day = (days.groupBy("day").agg(F.max("s").alias("s"))
                .withColumn("next_s", F.first("s", ignorenulls=True).over(w)).select("day", "next_s"))
    out = (failed.join(same_day, "run_id", "left").join(next_day, "day", "left"))
    return out.select("run_id", "failed_at", "stage", "message",
                      F.coalesce(F.col("s")["ok_run"], F.col("next_s")["ok_run"]).alias("next_ok_run"))


def files_pending_load(log: DataFrame, csv_lines: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Landing files that no successful run has extracted, with their kind and file time."""
    runs = run_outcomes(log).where(F.col("failed") == 0).select("run_id")
    loaded = (log.where((F.col("stage") == "extract") & F.col("source_path").isNotNull())
              .join(runs, "run_id", "left_semi").select(F.col("source_path").alias("path")).distinct())
    files = (csv_lines.groupBy("path").agg(F.max("modification_time").alias("modification_time"))
             .withColumn("kind", F.lit("csv"))
             .unionByName(workbooks.select("path", "modification_time").withColumn("kind", F.lit("workbook"))))
    return files.join(loaded, "path", "left_anti").select("path", "kind", "modification_time")
