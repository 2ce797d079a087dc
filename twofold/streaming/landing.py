"""Incremental ingest of landing files: each file staged exactly once across runs.

The landing tables hold files (CSV exports as lines, workbooks as bytes).
Each run takes the files not yet ingested, oldest modification time first,
scans them, and writes their rows to a staging table and their rejects to
quarantine tables, all partitioned by the run's batch number.  Only then is
the batch recorded in the ingest log.  A run that stops half-way has not
recorded its batch, so the next run reuses the batch number and its writes
replace the partial ones (dynamic partition overwrite): nothing is lost or
staged twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from twofold.context import cut_lineage
from twofold.plans.runlog import utc_day
from twofold.sinks.tables import attach_table, default_path, ensure_database, write_partitioned
from twofold.sources import landing, workbooks

STAGING_COLUMNS = ["source", "path", "line_no", "USER_ID", "NAME", "GENDER", "DOB", "CITY", "EMAIL", "COUNTRY"]
LOG_SCHEMA = StructType([
    StructField("path", StringType()), StructField("kind", StringType()),
    StructField("modification_time", TimestampType()), StructField("batch_id", LongType()),
])


@dataclass(frozen=True)
class IngestTables:
    staging: str
    log: str
    csv_quarantine: str
    workbook_quarantine: str
    folder: str | None = None

    def path(self, name: str) -> str | None:
        return f"{self.folder}/{name.rsplit('.', 1)[-1]}" if self.folder else None


def write_batch(df: DataFrame, table: str, path: str | None) -> None:
    """Replace the partitions of the batches that ``df`` has in ``table`` (creating the table on first use)."""
    spark = df.sparkSession
    if attach_table(spark, table, path):
        cols = spark.table(table).columns
        # By path: a write by table name would replace the other batches too.
        write_partitioned(df.select(*cols), path or default_path(spark, table), ["batch_id"])
        spark.catalog.recoverPartitions(table)
    else:
        ensure_database(spark, table)
        w = df.write.mode("overwrite").format("parquet").partitionBy("batch_id")
        if path:
            w = w.option("path", path)
        w.saveAsTable(table)


def write_one_batch(df: DataFrame, table: str, path: str | None, batch_id: int) -> None:
    """Make ``df`` the rows of one batch in ``table``, written straight into the folder of its partition.

    :func:`write_batch` finds partitions by a column, for which Spark first sorts all rows.
    """
    spark = df.sparkSession
    if not attach_table(spark, table, path):
        empty = spark.createDataFrame([], df.schema)
        write_batch(empty.withColumn("batch_id", F.lit(batch_id).cast("bigint")), table, path)
    rows = df.select(*(c for c in spark.table(table).columns if c != "batch_id"))
    rows.write.mode("overwrite").parquet(f"{(path or default_path(spark, table)).rstrip('/')}/batch_id={batch_id}")
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def landing_files(csv_lines: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """One row per landing file: path, kind and modification time."""
    csv = csv_lines.groupBy("path").agg(F.min("modification_time").alias("modification_time")) \
        .withColumn("kind", F.lit("csv"))
    books = workbook_files.select("path", "modification_time").withColumn("kind", F.lit("workbook"))
    return csv.unionByName(books)


def ingest_once(spark: SparkSession, csv_lines: DataFrame, workbook_files: DataFrame, tables: IngestTables,
                max_files: int | None = None, by_month: bool = False) -> int:
    """Stage the pending files (at most ``max_files``, oldest first); returns files ingested.

    They make up one batch, or with ``by_month`` one for each UTC month, in month order.
    """
    files = landing_files(csv_lines, workbook_files)
    if attach_table(spark, tables.log, tables.path(tables.log)):
        log = spark.table(tables.log)
        done = log.select("path")
        last = log.agg(F.max("batch_id")).first()[0] or 0
    else:
        done = spark.createDataFrame([], "path string")
        last = 0
    pending = files.join(done, "path", "left_anti")
    if max_files is not None:
        # The oldest files form this run's batch; the rest wait for the next run.
        pending = pending.orderBy("modification_time", "path").limit(max_files)
    month = F.trunc(utc_day(F.col("modification_time")), "month") if by_month else F.lit(None).cast("date")
    pending = cut_lineage(pending.withColumn("month", month))
    months = pending.groupBy("month").agg(F.count("*").alias("files")).orderBy("month").collect()
    n_files = sum(m.files for m in months)
    if n_files == 0:
        return 0
    number = spark.createDataFrame([(m.month, last + i) for i, m in enumerate(months, 1)], "month date, batch_id bigint")
    pending = pending.join(F.broadcast(number), pending["month"].eqNullSafe(number["month"])).select("path", "kind", "modification_time", "batch_id")
    lines = csv_lines.join(pending.where(F.col("kind") == "csv").select("path"), "path", "left_semi")
    books = workbook_files.join(pending.where(F.col("kind") == "workbook").select("path"), "path", "left_semi")
    cores = spark.sparkContext.defaultParallelism
    if workbook_files.rdd.getNumPartitions() < cores:
        books = books.repartition(cores)  # decoding takes far longer than moving the files
    # Good rows and rejects come from one parse and one decode of each file.
    classified = landing.classify_lines(lines.select("path", "line_no", "line")).persist(StorageLevel.MEMORY_AND_DISK)
    decoded = workbooks.decode_workbooks(books).persist(StorageLevel.MEMORY_AND_DISK)
    a = landing.good_rows(classified).select(
        F.lit("A").alias("source"), "path", "line_no", "USER_ID", "NAME", "GENDER", "DOB", "CITY",
        F.lit(None).cast("string").alias("EMAIL"), F.lit(None).cast("string").alias("COUNTRY"))
    b = workbooks.excel_scan(decoded).select(
        F.lit("B").alias("source"), "path", F.col("row_no").alias("line_no"), "USER_ID", "NAME", "GENDER",
        "DOB", F.lit(None).cast("string").alias("CITY"), "EMAIL", "COUNTRY")

    def numbered(rows: DataFrame) -> DataFrame:
        if len(months) == 1:
            return rows.withColumn("batch_id", F.lit(last + 1).cast("bigint"))
        return rows.join(pending.select("path", "batch_id"), "path").select(*rows.columns, "batch_id")

    try:
        for rows, table in ((a.unionByName(b).select(*STAGING_COLUMNS), tables.staging),
                            (landing.rejected_lines(classified), tables.csv_quarantine),
                            (workbooks.bad_workbooks(decoded, books), tables.workbook_quarantine)):
            write_batch(numbered(rows), table, tables.path(table))
    finally:
        classified.unpersist()
        decoded.unpersist()
    write_batch(pending, tables.log, tables.path(tables.log))
    return n_files


def ingest_all(spark: SparkSession, csv_lines: DataFrame, workbook_files: DataFrame, tables: IngestTables,
               files_per_run: int | None = None) -> int:
    """Run :func:`ingest_once` until no file is pending; returns the runs that staged files.

    Each run has a fixed cost, so a large backlog is best taken without ``files_per_run``.
    """
    runs = 0
    while ingest_once(spark, csv_lines, workbook_files, tables, files_per_run):
        runs += 1
    return runs


def staged_rows(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """The staging table read back, without its batch numbers."""
    attach_table(spark, tables.staging, tables.path(tables.staging))
    return spark.table(tables.staging).select(*STAGING_COLUMNS)
