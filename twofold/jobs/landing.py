"""Jobs over the landing tables: CSV export lines and partner B workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twofold.jobs.loads import target
from twofold.sinks import tables as sinks
from twofold.sources import landing, workbooks
from twofold.plans.etl import CSV_LINES_SCHEMA, WORKBOOKS_SCHEMA, read_landing


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lines read under their declared schema: every cell stays text, nothing is inferred."""
    return (read_landing(spark, f"{folder.rstrip('/')}/csv_lines.parquet", CSV_LINES_SCHEMA)
            .select("path", "line_no", "line"))


def _books(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing(spark, f"{folder.rstrip('/')}/workbooks.parquet", WORKBOOKS_SCHEMA)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed partner A rows parsed from the landing CSV lines by header name."""
    return landing.csv_scan(_lines(spark, folder))


def csv_bad_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lines that cannot become rows, written to a quarantine table and read back."""
    bad = landing.csv_quarantine(_lines(spark, folder))
    name, path = target(spark, "csv_quarantine")
    sinks.replace_load(bad, name, bad.schema, path)
    return spark.table(name)


def csv_header_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Landing CSV files grouped by header layout."""
    return landing.header_variants(_lines(spark, folder))


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Every header field of every landing CSV file with its normalised name.

    Files in which two fields share a name are left out and listed in the
    table ``header_conflicts``.
    """
    lines = _lines(spark, folder)
    bad = landing.header_conflicts(lines)
    name, path = target(spark, "header_conflicts")
    sinks.replace_load(bad, name, bad.schema, path)
    return landing.header_fields(lines)


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return workbooks.decode_workbooks(_books(spark, folder))


def excel_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed partner B rows decoded from the first sheet of every landing workbook."""
    return workbooks.excel_scan(_decoded(spark, folder))


def workbook_bad_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landing workbooks that cannot be decoded, written to a quarantine table and read back."""
    books = _books(spark, folder)
    bad = workbooks.bad_workbooks(workbooks.decode_workbooks(books), books)
    name, path = target(spark, "workbook_quarantine")
    sinks.replace_load(bad, name, bad.schema, path)
    return spark.table(name)


def workbook_sheet_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets, first sheet, date system and data rows of every landing workbook that opens."""
    return workbooks.sheet_inventory(_decoded(spark, folder))
