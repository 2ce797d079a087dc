"""FINAL kept current between full extracts, from the small update files of both partners.

Each partner has a table with one record per user, in which every field stands
with the place it came from: when its row was extracted, and in which file and
line.  A file is merged by keeping the later place for each field, so the order
of the files, late files and files applied twice make no difference.

A run merges the files that the log does not list, replaces FINAL, and logs the
files last.  A run that dies is repeated by the next one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twofold.context import RunClock
from twofold.functions.dates import DEFAULT_FORMATS
from twofold.functions.text import null_tokens
from twofold.plans import layers
from twofold.sinks.tables import attach_table, replace_load, write_partitioned

FIELDS = ("NAME", "GENDER", "DOB", "EMAIL")
PLACE = StructType().add("update", "boolean").add("file", "string").add("line", "long")
VALUE = StructType().add("at", "timestamp").add("place", PLACE).add("value", "string")
RECORD_SCHEMA = StructType().add("USER_ID", "long")
for _field in FIELDS:
    RECORD_SCHEMA.add(_field, VALUE)
FILE_SCHEMA = "source string, update boolean, file string, rows bigint, run bigint"


@dataclass(frozen=True)
class RefreshTables:
    """Names of the partners' record tables and of FINAL, and the folder that holds them and the log."""

    a: str
    b: str
    final: str
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table.rsplit('.', 1)[-1]}"


def merged_records(rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One record per non-null user id: each field's value from the latest row that has one.

    ``rows`` is as :func:`twofold.plans.matching.all_records` gives it, for one
    partner; ``stored`` holds records merged before.
    """
    def newest(field: str):
        value = null_tokens(field)
        return F.when(value.isNotNull(), F.struct(F.col("EXTRACTED_AT").alias("at"), F.col("PLACE").alias("place"), value.alias("value")))

    found = rows.where("USER_ID is not null").select("USER_ID", *(newest(f).alias(f) for f in FIELDS))
    return (found.unionByName(stored) if stored else found).groupBy("USER_ID").agg(*(F.max(f).alias(f) for f in FIELDS))


def applied_files(spark: SparkSession, tables: RefreshTables) -> DataFrame:
    """The log: each file with its rows and the run that applied it."""
    try:
        return spark.read.schema(FILE_SCHEMA).parquet(f"{tables.folder}/files")
    except AnalysisException:  # before the first run
        return spark.createDataFrame([], FILE_SCHEMA)


def refresh_final(records: DataFrame, tables: RefreshTables, clock: RunClock | None = None) -> int:
    """Apply the files in ``records`` that are not applied yet, and rebuild FINAL; returns the number of files."""
    spark = records.sparkSession
    log = applied_files(spark, tables)
    own = records.select("*", F.col("SOURCE").alias("source_"), F.col("PLACE.update").alias("update_"), F.col("PLACE.file").alias("file_"))
    new = own.join(log, (F.col("source_") == log["source"]) & (F.col("update_") == log["update"]) & (F.col("file_") == log["file"]), "left_anti")
    run = (log.agg(F.max("run")).first()[0] or 0) + 1
    files = new.groupBy(F.col("source_").alias("source"), F.col("update_").alias("update"), F.col("file_").alias("file")).agg(F.count("*").alias("rows"))
    files = files.withColumn("run", F.lit(run).cast("bigint")).persist()
    try:
        count = files.count()
        if count:
            sides = []
            for source, name in (("A", tables.a), ("B", tables.b)):
                stored = spark.table(name) if attach_table(spark, name, tables.path(name)) else None
                # Grouping has brought each user's rows together; sorted files let readers skip to an id.
                replace_load(merged_records(new.where(F.col("SOURCE") == source), stored).sortWithinPartitions("USER_ID"), name, RECORD_SCHEMA, tables.path(name))
                sides.append(spark.table(name).select("USER_ID", *(F.col(f"{f}.value").alias(f) for f in FIELDS if f != "EMAIL" or source == "B")))
            final = layers.final_layer(*sides, clock or RunClock.now(), date_formats=DEFAULT_FORMATS, skew=False)
            replace_load(final, tables.final, layers.FINAL_SCHEMA, tables.path(tables.final))
            write_partitioned(files, f"{tables.folder}/files", ["run"])
        return count
    finally:
        files.unpersist()
