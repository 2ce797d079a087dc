"""Structured Streaming jobs over the partner extracts.

Each job reads the extracts with ``readStream`` and writes through a sink
that is exactly-once across restarts: the Parquet file sink (its commit log
lists only finished files), or ``foreachBatch`` writes keyed by micro-batch
id, so a replayed batch replaces its own output.  Progress and state live in
the checkpoint folder passed in, which must be on shared storage.

A streaming job cannot wait for a column's first value, so birth dates are
always parsed against the explicit format list.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twofold.context import RunClock, cut_lineage
from twofold.functions.dates import DEFAULT_FORMATS
from twofold.operators.headers import normalize_headers
from twofold.operators.rows import filter_eligible, select_columns
from twofold.plans import layers
from twofold.plans.catch_up import completed_pairs
from twofold.plans.matching import all_records
from twofold.sources.tables import A_BUSINESS, B_BUSINESS


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under a folder or matching a glob, as a stream; the schema is
    read from the files present."""
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return normalize_headers(r.parquet(path))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present, and surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def raw_ingest(spark: SparkSession, a_path: str, b_path: str, target: str, checkpoint: str,
               clock: RunClock, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean partner rows into the RAW target as they arrive (append, exactly once)."""
    a = read_stream(spark, a_path, max_files_per_trigger).select(*A_BUSINESS)
    b = read_stream(spark, b_path, max_files_per_trigger).select(*B_BUSINESS)
    raw = layers.raw_layer(a, b, clock, date_formats=DEFAULT_FORMATS)
    return (raw.writeStream.format("parquet").option("path", target)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())


def dedup_ingest(spark: SparkSession, a_path: str, target: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Partner A rows without re-sent copies: one row per (source_file, line_no).

    Each micro-batch is compared with the lines that the target already holds,
    leaving out its own from an earlier attempt, so a copy is dropped and a new
    line kept however late either arrives.  No state grows with the stream.
    """
    a = read_stream(spark, a_path, max_files_per_trigger)
    key, write = ["source_file", "line_no"], _write_batch_partition(target)

    def add_new(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(key)
        try:
            held = batch.sparkSession.read.parquet(target).where(F.col("batch_id") != batch_id)
        except AnalysisException:  # the first batch
            held = None
        if held is not None:
            # Only lines of the files that came again can be copies.
            held = held.select(key).join(batch.select("source_file").distinct(), "source_file", "left_semi")
            rows = cut_lineage(rows.join(held, key, "left_anti").select(rows.columns))
        write(rows, batch_id)

    return (a.toDF(*[c.lower() for c in a.columns]).writeStream.foreachBatch(add_new)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())


def _write_batch_partition(path: str):
    """foreachBatch writer: each micro-batch replaces its own ``batch_id`` partition.

    Rows go straight to the partition's folder; Spark would sort them to find it by a column.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def final_upsert(spark: SparkSession, a_path: str, b_path: str, target: str, checkpoint: str,
                 clock: RunClock, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep FINAL current as either partner's rows arrive.

    Each micro-batch adds its rows, cleaned, to the folder ``<target>_rows`` and
    pairs them with all that arrived until then, so each pair is made once, when
    its later row arrives, however late.  Pairs are resolved and filtered as in
    the batch FINAL layer with explicit date formats.  Rows wait in storage, not
    in the executors' memory.  Each micro-batch has its own partition of both
    folders, so a replayed batch overwrites itself and no pair is doubled.
    """
    a = layers.clean_rows(read_stream(spark, a_path, max_files_per_trigger).select(*A_BUSINESS), clock)
    b = layers.clean_rows(read_stream(spark, b_path, max_files_per_trigger).select(*B_BUSINESS), clock)
    rows = a.withColumn("source", F.lit("A")).unionByName(b.withColumn("source", F.lit("B")), allowMissingColumns=True)
    add_rows, add_pairs = _write_batch_partition(f"{target}_rows"), _write_batch_partition(target)

    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        kept = filter_eligible(layers.pair_clean_rows(left, right, skew=False))
        return select_columns(kept.withColumn("LOAD_TIMESTAMP", clock.load_ts_col()), layers.FINAL_COLUMNS)

    def update(batch: DataFrame, batch_id: int) -> None:
        add_rows(batch, batch_id)
        arrived = batch.sparkSession.read.parquet(f"{target}_rows")
        held = (arrived.where(F.col("source") == source).select(*df.columns, "batch_id") for source, df in (("A", a), ("B", b)))
        add_pairs(completed_pairs(*held, batch_id, pairs), batch_id)

    return (rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def read_final_target(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*layers.FINAL_COLUMNS)


def _utc_day(ts) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _arrivals(spark: SparkSession, a_path: str, b_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    cols = ["SOURCE_FILE", "EXTRACTED_AT", "RECEIVED_AT"]
    a = read_stream(spark, a_path, max_files_per_trigger).select(F.lit("A").alias("source"), *cols)
    b = read_stream(spark, b_path, max_files_per_trigger).select(F.lit("B").alias("source"), *cols)
    return a.unionByName(b)


def _replace_table(path: str):
    """foreachBatch writer for complete-mode results: the folder always holds the latest result."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def daily_intake(spark: SparkSession, a_path: str, b_path: str, target: str, checkpoint: str,
                 late_hours: float = 24.0, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Rows, files and late rows per UTC arrival day and source, maintained as a stream.

    Nothing is dropped for lateness: every day stays open, and the state is
    one row per day and source (with that day's file names).
    """
    s = _arrivals(spark, a_path, b_path, max_files_per_trigger)
    late = (F.unix_micros("RECEIVED_AT") - F.unix_micros("EXTRACTED_AT")) > F.lit(int(late_hours * 3_600_000_000))
    agg = (s.groupBy(_utc_day(F.col("RECEIVED_AT")).alias("day"), "source")
           .agg(F.count(F.lit(1)).alias("rows"), F.collect_set("SOURCE_FILE").alias("file_set"),
                F.sum(late.cast("long")).alias("late_rows"))
           .select("day", "source", "rows", F.size("file_set").cast("bigint").alias("files"), "late_rows"))
    return (agg.writeStream.foreachBatch(_replace_table(target)).option("checkpointLocation", checkpoint)
            .outputMode("complete").trigger(availableNow=True).start())


def windowed_counts(spark: SparkSession, a_path: str, b_path: str, target: str, checkpoint: str,
                    lateness: str = "7 days", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Daily row counts by extract time, per source, with a lateness bound.

    Rows whose extract time is older than the watermark (latest extract time
    seen, less ``lateness``) when they arrive are dropped; a day's count is
    final once the watermark passes its end.  Updated counts are upserted per
    micro-batch into a small table keyed by (day, source).
    """
    s = _arrivals(spark, a_path, b_path, max_files_per_trigger)
    agg = (s.withWatermark("EXTRACTED_AT", lateness)
           .groupBy(F.window("EXTRACTED_AT", "1 day"), "source").agg(F.count(F.lit(1)).alias("rows"))
           .select(_utc_day(F.col("window.start")).alias("day"), "source", "rows"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        try:
            old = spark_.read.parquet(target)
        except AnalysisException:
            old = None
        merged = batch if old is None else batch.unionByName(
            old.join(batch.select("day", "source"), ["day", "source"], "left_anti"))
        merged = cut_lineage(merged)
        merged.write.mode("overwrite").parquet(target)
    return (agg.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
            .outputMode("update").trigger(availableNow=True).start())


def latest_record(spark: SparkSession, a_path: str, b_path: str, updates_path: str, target: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each partner's latest record per user, from extracts and update files as they arrive.

    The latest is the one extracted last, however late it arrives; of rows
    extracted at one moment, an update comes after an extract, then file name
    and line decide.  The target holds the state: each micro-batch adds the
    latest record of every user it has, in a partition of its own, and
    :func:`read_latest_records` picks the last of each user.  So memory does not
    grow with the number of users, and a repeated batch replaces itself.
    """
    paths = (a_path, b_path, updates_path)
    rows = all_records(*(read_stream(spark, p, max_files_per_trigger) for p in paths)).where("USER_ID is not null")
    write = _write_batch_partition(target)

    def update(batch: DataFrame, batch_id: int) -> None:
        record = F.struct("EXTRACTED_AT", "PLACE", "NAME", "GENDER", "DOB")
        write(batch.groupBy("SOURCE", "USER_ID").agg(F.max(record).alias("record")), batch_id)

    return (rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def read_latest_records(spark: SparkSession, target: str) -> DataFrame:
    """The records that :func:`latest_record` keeps, one per partner and user."""
    latest = spark.read.parquet(target).groupBy("SOURCE", "USER_ID").agg(F.max("record").alias("r"))
    return latest.select(
        F.col("SOURCE").alias("source"), F.col("USER_ID").alias("user_id"), F.col("r.NAME").alias("name"), F.col("r.GENDER").alias("gender"),
        F.col("r.DOB").alias("dob"), F.col("r.PLACE.file").alias("source_file"), F.col("r.PLACE.line").alias("line_no"),
        F.col("r.EXTRACTED_AT").alias("extracted_at"))
