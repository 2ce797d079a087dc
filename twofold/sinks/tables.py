"""Loading layers into targets: replace, append and partitioned folders.

Every write goes through :func:`observed_write`, which counts the rows as
they are written (``DataFrame.observe``), so reporting a load never needs a
second pass over the data.  Rows are conformed to the target schema by name
before anything is written.

A replaced table has two folders, ``<path>.a`` and ``<path>.b``.  New rows go to
the one not in use; when all are written, a row in ``<path>.versions`` makes
that folder the current one and the catalog is pointed to it.  A run that dies
before that leaves the old rows as they are, and the next run writes over what
it left.  One writer at a time may replace a table.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twofold.operators.rows import conform_to_schema


def observed_write(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` on ``df`` and return the number of rows it wrote."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def attach_table(spark: SparkSession, name: str, path: str | None) -> bool:
    """Whether table ``name`` exists, after registering files that an earlier session left at ``path``.

    A new session's catalog may not know a table whose files are still in
    storage; it is then taken over as it is, never overwritten.
    """
    if path:
        version = current_version(spark, path)
        if version:
            point_to(spark, name, f"{path}.{version.slot}")
            return True
    if table_exists(spark, name) or not path:
        return table_exists(spark, name)
    try:
        if not spark.read.parquet(path).columns:
            return False
    except AnalysisException:  # nothing there yet
        return False
    ensure_database(spark, name)
    spark.catalog.createTable(name, path=path, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    return True


def ensure_database(spark: SparkSession, table: str) -> None:
    """Create the table's database if it is named and missing."""
    if "." in table:
        db = table.rsplit(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")


VERSION_SCHEMA = "version bigint, slot string, row_count bigint, written_at timestamp"


def current_version(spark: SparkSession, path: str) -> Row | None:
    """The last completed replacement of the table at ``path``, or nothing."""
    try:
        versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{path}.versions")
    except AnalysisException:  # never replaced
        return None
    return versions.orderBy(F.desc("version")).first()


def default_path(spark: SparkSession, name: str) -> str:
    """Where the table's database keeps it."""
    database, table = name.rsplit(".", 1) if "." in name else (spark.catalog.currentDatabase(), name)
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}"


def point_to(spark: SparkSession, name: str, location: str) -> None:
    """Make catalog table ``name`` read the Parquet folder ``location``."""
    ensure_database(spark, name)
    if table_exists(spark, name):
        rows = spark.read.parquet(location)
        if spark.table(name).schema == rows.schema:
            quoted = location.replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
            return
        spark.sql(f"DROP TABLE {name}")  # other columns need a new entry
    spark.catalog.createTable(name, path=location, source="parquet")


def create_or_replace_table(spark: SparkSession, name: str, schema: StructType, path: str | None = None) -> None:
    """Leave an empty table ``name`` with ``schema``, discarding any old rows.

    ``path`` says where the table's files live; a new session can take over a
    table that an earlier one wrote there.
    """
    replace_load(spark.createDataFrame([], schema), name, schema, path)


def replace_load(df: DataFrame, name: str, schema: StructType, path: str | None = None) -> int:
    """Full refresh: the table afterwards holds exactly ``df``'s rows.  Returns rows written.

    The table stays readable with its old rows until all new ones are written,
    so ``df`` may read the table itself.  The old files stay until the next
    replacement writes over them.
    """
    spark = df.sparkSession
    ensure_database(spark, name)
    path = (path or default_path(spark, name)).rstrip("/")
    rows = conform_to_schema(df, schema)
    attach_table(spark, name, path)  # an earlier run may have died before it told the catalog
    last = current_version(spark, path)
    version, slot = (last.version + 1, "b" if last.slot == "a" else "a") if last else (1, "a")
    written = observed_write(rows, lambda d: d.write.mode("overwrite").parquet(f"{path}.{slot}"))
    entry = spark.range(1, numPartitions=1).select(
        F.lit(version).cast("bigint").alias("version"), F.lit(slot).alias("slot"), F.lit(written).cast("bigint").alias("row_count"),
        F.current_timestamp().alias("written_at"))
    entry.write.mode("append").parquet(f"{path}.versions")
    point_to(spark, name, f"{path}.{slot}")
    return written


def empty_replaced(spark: SparkSession, path: str) -> None:
    """Leave no rows in the files that the last replacement of the table at ``path`` put out of use."""
    used = current_version(spark, path).slot
    slot, rows = "b" if used == "a" else "a", spark.read.parquet(f"{path}.{used}")
    spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{path}.{slot}")


def append_load(df: DataFrame, name: str) -> int:
    """Append by column name to an existing table; a missing table is an error.

    The table's own schema decides types and order.  Returns rows appended.
    A rerun appends the rows again.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        raise ValueError(f"target table {name} does not exist")
    schema = spark.table(name).schema
    rows = conform_to_schema(df, schema)
    return observed_write(rows, lambda d: d.write.mode("append").format("parquet").saveAsTable(name))


def table_files(spark: SparkSession, name: str) -> set[str]:
    """Paths of the files that table ``name`` now has."""
    spark.catalog.refreshTable(name)
    return {unquote(f) for f in spark.table(name).inputFiles()}


def rows_since(spark: SparkSession, name: str, before: set[str]) -> DataFrame:
    """The rows appended to table ``name`` since :func:`table_files` gave ``before``."""
    new = sorted(table_files(spark, name) - before)
    schema = spark.table(name).schema
    return spark.read.schema(schema).parquet(*new) if new else spark.createDataFrame([], schema)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> int:
    """Write a Parquet folder partitioned by ``partition_by``, replacing only the
    partitions this write contains (dynamic partition overwrite)."""
    return observed_write(df, lambda d: d.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                          .partitionBy(*partition_by).parquet(path))
