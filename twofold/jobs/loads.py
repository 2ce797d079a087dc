"""Load jobs: targets in the shared workspace folder, filled from the partner or landing tables.

Target tables are external catalog tables whose files live below
``spark.checkpoint.dir`` (see :func:`twofold.context.workspace`), in the
database ``twofold``.  Each job reads its result back from the target.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.context import PINNED_CLOCK, RunClock, workspace
from twofold.operators.rows import conform_to_schema
from twofold.plans import etl, layers, targets as target_plans
from twofold.plans.audit import RunAudit
from twofold.sinks import database as database_sink
from twofold.sinks import tables as sinks
from twofold.sinks.database import Database
from twofold.sources.tables import A_ORDER, B_ORDER, read_table, source_a, source_b

DATABASE = "twofold"


def target(spark: SparkSession, name: str) -> tuple[str, str]:
    """(catalog name, storage folder) of a target table in the workspace."""
    return f"{DATABASE}.{name}", workspace(spark, "tables", name)


def _layers(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    a, b = source_a(spark, folder), source_b(spark, folder)
    raw = layers.raw_layer(a, b, PINNED_CLOCK, a_order=A_ORDER, b_order=B_ORDER)
    final = layers.final_layer(a, b, PINNED_CLOCK, a_order=A_ORDER, b_order=B_ORDER)
    return raw, final


def create_or_replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """A FINAL target holding the loaded rows, replaced by an empty table of the FINAL schema."""
    name, path = target(spark, "final_created")
    sinks.replace_load(target_plans.current_final(read_table(spark, folder, "final_users_current")),
                       name, layers.FINAL_SCHEMA, path)
    sinks.create_or_replace_table(spark, name, layers.FINAL_SCHEMA, path)
    return spark.table(name)


def append_load(spark: SparkSession, folder: str) -> DataFrame:
    """An empty RAW target, RAW appended twice by column name, read back."""
    raw, _ = _layers(spark, folder)
    name, path = target(spark, "raw_append")
    sinks.create_or_replace_table(spark, name, layers.RAW_SCHEMA, path)
    shuffled = raw.select(*reversed(raw.columns))
    sinks.append_load(shuffled, name)
    sinks.append_load(raw, name)
    return spark.table(name)


def replace_load(spark: SparkSession, folder: str) -> DataFrame:
    """A FINAL target holding earlier rows, replaced by FINAL twice, read back."""
    _, final = _layers(spark, folder)
    name, path = target(spark, "final_replace")
    earlier = target_plans.current_final(read_table(spark, folder, "final_users_current"))
    sinks.replace_load(earlier, name, layers.FINAL_SCHEMA, path)
    sinks.replace_load(final, name, layers.FINAL_SCHEMA, path)
    sinks.replace_load(final, name, layers.FINAL_SCHEMA, path)
    return spark.table(name)


def loaded_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written to the RAW and FINAL targets by one replace run, counted during the writes."""
    raw, final = _layers(spark, folder)
    raw_name, raw_path = target(spark, "raw_counts")
    final_name, final_path = target(spark, "final_counts")
    n_raw = sinks.replace_load(raw, raw_name, layers.RAW_SCHEMA, raw_path)
    n_final = sinks.replace_load(final, final_name, layers.FINAL_SCHEMA, final_path)
    return spark.createDataFrame([("RAW", n_raw), ("FINAL", n_final)], "target string, rows bigint")


def partitioned_raw_write(spark: SparkSession, folder: str) -> DataFrame:
    """RAW written to a Parquet folder partitioned by SOURCE and LOAD_DATE, read back."""
    a, b = source_a(spark, folder), source_b(spark, folder)
    raw = layers.raw_layer(a, b, PINNED_CLOCK, a_order=A_ORDER, b_order=B_ORDER, source_col="SOURCE")
    raw = raw.withColumn("LOAD_DATE", F.to_date("LOAD_TIMESTAMP"))
    path = workspace(spark, "folders", "raw_by_source_date")
    sinks.write_partitioned(raw, path, ["SOURCE", "LOAD_DATE"])
    back = spark.read.parquet(path)
    return back.select(*layers.RAW_COLUMNS, "SOURCE", F.col("LOAD_DATE").cast("date").alias("LOAD_DATE"))


def jdbc_load(spark: SparkSession, folder: str, database: Database, table: str = "FINAL_USERS") -> DataFrame:
    """FINAL written to a database table in batches (replace mode), read back from the database."""
    _, final = _layers(spark, folder)
    database_sink.jdbc_load(conform_to_schema(final, layers.FINAL_SCHEMA), database, table)
    return conform_to_schema(database_sink.read_jdbc(spark, database, table, "USER_ID"), layers.FINAL_SCHEMA)


def files_to_database_load(spark: SparkSession, folder: str, database: Database, clock: RunClock | None = None,
                           raw: str = "RAW_USERS", final: str = "FINAL_USERS", audit: RunAudit | None = None) -> DataFrame:
    """RAW and FINAL of a folder of CSV exports and workbooks, loaded into a database and read back from there.

    Column ``layer`` tells the tables apart; FINAL has no CITY and COUNTRY.
    """
    audit = audit or RunAudit(spark, secrets=database.secrets)
    etl.load_folder(spark, folder, etl.DatabaseTargets(database, raw, final), clock=clock, audit=audit)
    tables = [
        conform_to_schema(database_sink.read_jdbc(spark, database, name, "USER_ID"), layers.RAW_SCHEMA)
        .select(F.lit(layer).alias("layer"), "USER_ID", "NAME", "GENDER", "DOB", "CITY", "EMAIL", "COUNTRY", "AGE", "LOAD_TIMESTAMP")
        for layer, name in (("RAW", raw), ("FINAL", final))
    ]
    return tables[0].unionByName(tables[1])


def final_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """New FINAL rows merged into the loaded final target by user id, read back."""
    _, final = _layers(spark, folder)
    name, path = target(spark, "final_merge")
    current = target_plans.current_final(read_table(spark, folder, "final_users_current"))
    sinks.replace_load(current, name, layers.FINAL_SCHEMA, path)
    merge_into(spark, final, name, path)
    return spark.table(name)


def merge_into(spark: SparkSession, new: DataFrame, name: str, path: str) -> int:
    """Upsert ``new`` into table ``name`` by USER_ID, idempotently.

    The table keeps its old rows until all merged ones are written.
    """
    merged = target_plans.upsert_by_key(conform_to_schema(new, layers.FINAL_SCHEMA), spark.table(name))
    return sinks.replace_load(merged, name, layers.FINAL_SCHEMA, path)


def final_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned history of final attributes, written to a history table and read back."""
    _, final = _layers(spark, folder)
    current = target_plans.current_final(read_table(spark, folder, "final_users_current"))
    history = target_plans.scd2_history(final, current, PINNED_CLOCK.load_ts)
    name, path = target(spark, "final_history")
    sinks.replace_load(history, name, history.schema, path)
    return spark.table(name)


def _landing_targets(spark: SparkSession, folder: str, prefix: str) -> etl.Targets:
    prefix = _own(folder, prefix)
    raw, raw_path = target(spark, f"{prefix}_raw")
    final, final_path = target(spark, f"{prefix}_final")
    ql, ql_path = target(spark, f"{prefix}_csv_quarantine")
    qw, qw_path = target(spark, f"{prefix}_workbook_quarantine")
    return etl.Targets(raw=raw, final=final, raw_path=raw_path, final_path=final_path,
                       csv_quarantine=ql, csv_quarantine_path=ql_path,
                       workbook_quarantine=qw, workbook_quarantine_path=qw_path)


def _landing(folder: str) -> tuple[str, str]:
    return f"{folder.rstrip('/')}/csv_lines.parquet", f"{folder.rstrip('/')}/workbooks.parquet"


def _own(folder: str, prefix: str) -> str:
    """A table prefix of each input folder's own, so that runs over two folders never mix."""
    return f"{prefix}_{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:12]}"


def _audit(spark: SparkSession, folder: str, prefix: str) -> RunAudit:
    name, path = target(spark, f"{_own(folder, prefix)}_audit")
    sinks.ensure_database(spark, name)
    return RunAudit(spark, table=name, path=path)


def etl_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh from the landing tables; the FINAL target read back after the load."""
    t = _landing_targets(spark, folder, "etl")
    csv, books = _landing(folder)
    etl.run_load(spark, csv, books, t, clock=PINNED_CLOCK, audit=_audit(spark, folder, "etl"))
    return spark.table(t.final)


def etl_tolerant_load(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh resolving each field from whichever sources have it; FINAL read back."""
    t = _landing_targets(spark, folder, "tolerant")
    csv, books = _landing(folder)
    etl.run_load(spark, csv, books, t, clock=PINNED_CLOCK, audit=_audit(spark, folder, "tolerant"))
    return spark.table(t.final)


def etl_append_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append run (NAME from A whenever A has the column); the FINAL rows this run appended."""
    t = _landing_targets(spark, folder, "append")
    for name, path, schema in ((t.raw, t.raw_path, layers.RAW_SCHEMA), (t.final, t.final_path, layers.FINAL_SCHEMA)):
        if not sinks.attach_table(spark, name, path):
            sinks.create_or_replace_table(spark, name, schema, path)
    before = sinks.table_files(spark, t.final)
    csv, books = _landing(folder)
    etl.run_load(spark, csv, books, t, clock=PINNED_CLOCK, mode="append", name_policy="left", audit=_audit(spark, folder, "append"))
    return sinks.rows_since(spark, t.final, before)


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit records of one full-refresh run, one per stage in stage order."""
    t = _landing_targets(spark, folder, "audited")
    csv, books = _landing(folder)
    result = etl.run_load(spark, csv, books, t, clock=PINNED_CLOCK, audit=_audit(spark, folder, "audited"))
    return result.audit.select("stage", "status", "row_count", "message", "logged_at")


def etl_restart_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """A run stopped by a missing input, then a clean rerun; the FINAL target after the rerun."""
    t = _landing_targets(spark, folder, "restart")
    csv, books = _landing(folder)
    audit = _audit(spark, folder, "restart")
    try:
        etl.run_load(spark, csv + ".missing", books, t, clock=PINNED_CLOCK, audit=audit)
    except Exception:
        pass
    etl.run_load(spark, csv, books, t, clock=PINNED_CLOCK, audit=_audit(spark, folder, "restart"))
    return spark.table(t.final)
