"""The load run: landing files in, RAW and FINAL built, both targets loaded.

``run_load`` is the one entry point.  It reads the clock once, scans the CSV
lines and workbooks under declared schemas, quarantines what cannot be read,
builds and conforms *both* layer plans before the first write (so a schema
error leaves the targets untouched), then loads RAW first and FINAL second,
recording every stage in the audit.

The parsed landing lines and decoded workbooks are persisted for the run:
both layers and the quarantine read them, so each file is parsed once.  RAW is
persisted too, so counting and writing share one computation.  All are released
when the run ends.  FINAL is not: keys that repeat in both sources, such as
missing ones, can give it far more rows than the sources have.  Its pairs are
formed once, when they are written; before that they are counted by key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from twofold.context import RunClock
from twofold.operators.rows import conform_to_schema
from twofold.plans import layers
from twofold.plans.audit import RunAudit
from twofold.sinks import tables as sinks
from twofold.sinks.database import Database, jdbc_load
from twofold.sources import landing, workbooks
from twofold.sources.tables import spread

A_ORDER = ("PATH", "LINE_NO")
B_ORDER = ("PATH", "ROW_NO")


@dataclass(frozen=True)
class Targets:
    """Target table names, with optional storage folders for external tables."""

    raw: str
    final: str
    raw_path: str | None = None
    final_path: str | None = None
    csv_quarantine: str | None = None
    csv_quarantine_path: str | None = None
    workbook_quarantine: str | None = None
    workbook_quarantine_path: str | None = None

    def missing(self, spark: SparkSession) -> list[str]:
        stored = ((self.raw, self.raw_path), (self.final, self.final_path))
        return [name for name, path in stored if not sinks.attach_table(spark, name, path)]

    def load(self, layer: str, rows: DataFrame, mode: str) -> int:
        """Put the rows of layer ``raw`` or ``final`` into its table; returns how many."""
        name, path = (self.raw, self.raw_path) if layer == "raw" else (self.final, self.final_path)
        return sinks.replace_load(rows, name, rows.schema, path) if mode == "replace" else sinks.append_load(rows, name)


@dataclass(frozen=True)
class DatabaseTargets:
    """Target tables in a relational database; lines and files that cannot be read are only counted."""

    database: Database
    raw: str
    final: str
    csv_quarantine: None = None
    workbook_quarantine: None = None

    def missing(self, spark: SparkSession) -> list[str]:
        return [name for name in (self.raw, self.final) if not self.database.has_table(spark, name)]

    def load(self, layer: str, rows: DataFrame, mode: str) -> int:
        return jdbc_load(rows, self.database, self.raw if layer == "raw" else self.final, mode)


@dataclass
class RunResult:
    run_id: str
    raw_rows: int
    final_rows: int
    audit: DataFrame
    final: DataFrame


def scan_sources(csv_lines: DataFrame, workbook_files: DataFrame, persist: bool = False):
    """(A rows, B rows, quarantined CSV lines, bad workbooks, frames to release) from the landing tables.

    With ``persist`` the classified lines and the decoded workbooks are kept
    for the run, so good rows and rejects come from one parse and one decode.
    """
    classified = landing.classify_lines(csv_lines.select("path", "line_no", "line"))
    decoded = workbooks.decode_workbooks(workbook_files)
    kept = []
    if persist:
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
        kept = [classified, decoded]
    a = landing.good_rows(classified).withColumnRenamed("path", "PATH").withColumnRenamed("line_no", "LINE_NO")
    b = workbooks.excel_scan(decoded).withColumnRenamed("path", "PATH").withColumnRenamed("row_no", "ROW_NO")
    return a, b, landing.rejected_lines(classified), workbooks.bad_workbooks(decoded, workbook_files), kept


CSV_LINES_SCHEMA = StructType([
    StructField("path", StringType()), StructField("line_no", LongType()),
    StructField("line", StringType()), StructField("modification_time", TimestampType()),
])
WORKBOOKS_SCHEMA = StructType([
    StructField("path", StringType()), StructField("modification_time", TimestampType()),
    StructField("length", LongType()), StructField("content", BinaryType()),
])


def read_landing(spark: SparkSession, source: DataFrame | str, schema: StructType) -> DataFrame:
    """A landing table given as a DataFrame, or read from its Parquet path under
    ``schema`` (spread over the cores when it arrives in fewer splits)."""
    if isinstance(source, DataFrame):
        return source
    return spread(spark.read.schema(schema).parquet(source))


def present_columns(a: DataFrame, b: DataFrame, in_a: set[str], in_b: set[str]) -> tuple[DataFrame, DataFrame]:
    """Both sources without the columns that only the other one really has.

    The scans fill columns that no file of a source has with nulls.  A NAME that
    neither source has is an error.
    """
    if "NAME" not in in_a | in_b:
        raise ValueError("no source has a NAME column")
    return a.drop(*(in_b - in_a - {"USER_ID"})), b.drop(*(in_a - in_b - {"USER_ID"}))


def run_load(spark: SparkSession, csv_lines: DataFrame | str, workbook_files: DataFrame | str, targets: Targets | DatabaseTargets,
             clock: RunClock | None = None, mode: str = "replace", name_policy: str = "coalesce",
             date_formats: tuple[str, ...] | None = None, audit: RunAudit | None = None,
             before_stage: Callable[[str], None] | None = None) -> RunResult:
    """Load RAW and FINAL from the landing tables into ``targets``.

    ``mode`` is ``replace`` (full refresh: a rerun leaves one copy) or
    ``append`` (both targets must exist; a rerun duplicates rows).  A field may
    come from either source or both; if no file of either has a NAME column,
    or a target to append to is missing, the run fails before it writes.
    ``csv_lines`` and ``workbook_files`` are the landing tables, as frames or
    Parquet paths (read under declared schemas inside the extract stage, so a
    missing input is recorded as a failed extract).  ``before_stage`` is
    called with each stage name before it starts.
    """
    audit = audit or RunAudit(spark)
    hook = before_stage or (lambda name: None)
    persisted: list[DataFrame] = []
    try:
        with audit.stage("extract") as st:
            hook("extract")
            csv_lines = read_landing(spark, csv_lines, CSV_LINES_SCHEMA)
            workbook_files = read_landing(spark, workbook_files, WORKBOOKS_SCHEMA)
            _check_mode(spark, targets, mode)
            a, b, bad_lines, bad_books, kept = scan_sources(csv_lines, workbook_files, persist=True)
            persisted.extend(kept)
            a, b = present_columns(a, b, landing.file_columns(csv_lines), workbooks.workbook_columns(kept[1]))
            if targets.csv_quarantine:
                sinks.replace_load(bad_lines, targets.csv_quarantine, bad_lines.schema, targets.csv_quarantine_path)
            if targets.workbook_quarantine:
                sinks.replace_load(bad_books, targets.workbook_quarantine, bad_books.schema,
                                   targets.workbook_quarantine_path)
            st.rows = a.count() + b.count()
            st.message = "landing rows scanned"
        return load_sources(spark, a, b, targets, clock, mode, name_policy, date_formats, audit, before_stage)
    finally:
        for df in persisted:
            df.unpersist()


def _check_mode(spark: SparkSession, targets: Targets | DatabaseTargets, mode: str) -> None:
    if mode not in ("replace", "append"):
        raise ValueError(f"unknown mode {mode!r}")
    missing = targets.missing(spark) if mode == "append" else []
    if missing:
        raise ValueError(f"target tables missing: {missing}")


def load_sources(spark: SparkSession, a: DataFrame, b: DataFrame, targets: Targets | DatabaseTargets, clock: RunClock | None = None,
                 mode: str = "replace", name_policy: str = "coalesce", date_formats: tuple[str, ...] | None = None,
                 audit: RunAudit | None = None, before_stage: Callable[[str], None] | None = None) -> RunResult:
    """Build RAW and FINAL from two scanned sources and load them, RAW first.

    ``a`` and ``b`` have USER_ID, the fields that the source really has, and the
    row's place (``PATH`` and ``LINE_NO`` or ``ROW_NO``).  Each FINAL field comes
    from the source or sources that have it; a NAME or EMAIL that neither has
    is an error.  Both layers are complete before the first write, so an error
    until then leaves both targets as they were.
    """
    clock = clock or RunClock.now()
    audit = audit or RunAudit(spark)
    hook = before_stage or (lambda name: None)
    _check_mode(spark, targets, mode)
    built: dict[str, DataFrame] = {}
    loaded: dict[str, int] = {}
    try:
        for layer, schema in (("raw", layers.RAW_SCHEMA), ("final", layers.FINAL_SCHEMA)):
            with audit.stage(layer) as st:
                hook(layer)
                options = {"name_policy": name_policy} if layer == "final" else {}
                build = layers.final_layer if layer == "final" else layers.raw_layer
                rows = build(a, b, clock, a_order=A_ORDER, b_order=B_ORDER, date_formats=date_formats, **options)
                rows = conform_to_schema(rows, schema)
                built[layer] = rows.persist(StorageLevel.MEMORY_AND_DISK) if layer == "raw" else rows
                st.rows = rows.count() if layer == "raw" else layers.final_row_count(a, b, clock, A_ORDER, B_ORDER, date_formats)
        for layer, rows in built.items():
            with audit.stage(f"load_{layer}") as st:
                hook(f"load_{layer}")
                st.rows = loaded[layer] = targets.load(layer, rows, mode)
    finally:
        for df in built.values():
            df.unpersist()
    return RunResult(audit.run_id, loaded["raw"], loaded["final"], audit.frame(), built["final"])


def load_folder(spark: SparkSession, folder: str, targets: Targets | DatabaseTargets, csv_pattern: str = "*.csv",
                workbook_pattern: str = "*.xlsx", **options) -> RunResult:
    """As :func:`run_load`, from a folder of CSV exports and workbooks, searched with its subfolders.

    A folder without either kind of file fails in the extract stage, before any write.
    """
    csv_lines = landing.read_landing_files(spark, folder, csv_pattern)
    books = workbooks.read_workbook_files(spark, folder, workbook_pattern)
    audit = options.pop("audit", None) or RunAudit(spark)
    missing = [pattern for pattern, files in ((csv_pattern, csv_lines), (workbook_pattern, books)) if files.select("path").isEmpty()]
    if missing:
        with audit.stage("extract"):
            raise FileNotFoundError(f"no {' and no '.join(missing)} files in the input folder")
    return run_load(spark, csv_lines, books, targets, audit=audit, **options)
