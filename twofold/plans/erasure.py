"""People erased from all stored tables, under every id they are known by.

A run first stores whom it erases and the report, as ids and counts without
names or addresses.  Then it rewrites the tables and empties the files that they
replace.  A run that dies in between is finished by the next one from the
stored ids, since tables already rewritten no longer show who belongs together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.context import cut_lineage
from twofold.functions.text import email_key, name_key
from twofold.plans.identity import connected_components
from twofold.plans.matching import persons, shared_ids
from twofold.sinks.tables import attach_table, empty_replaced, replace_load

LOG_SCHEMA = "run bigint, finished boolean"


@dataclass(frozen=True)
class UserTables:
    """Names of the tables that hold users, and the folder with their files and the erasure log."""

    folder: str
    a: str
    b: str
    updates: str
    final: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name.rsplit('.', 1)[-1]}"


def people(spark: SparkSession, b: DataFrame, requests: DataFrame, shared: DataFrame) -> DataFrame:
    """``person_id`` and ``USER_ID`` for every id of the people behind the requested ids.

    Partner B ids with the same e-mail and name belong together, directly or
    through others; a person's least id names the person.  Shared ids belong to nobody.
    """
    keys = F.struct(email_key("EMAIL").alias("email"), name_key("NAME").alias("name"))
    rows = b.where("USER_ID is not null").join(shared, "USER_ID", "left_anti").select(keys.alias("grp"), F.col("USER_ID").alias("id"))
    labels = connected_components(spark, rows.where("grp.email is not null and grp.name is not null"))
    asked = requests.where("USER_ID is not null").join(shared, "USER_ID", "left_anti").select(F.col("USER_ID").alias("id")).distinct()
    named = asked.join(labels, "id", "left").select(F.coalesce("label", "id").alias("person_id")).distinct()
    joined = named.join(labels, F.col("person_id") == F.col("label"), "left")
    return joined.select("person_id", F.coalesce("id", "person_id").alias("USER_ID"))


def erasure_report(ids: DataFrame, a: DataFrame, b: DataFrame, updates: DataFrame, final: DataFrame, shared: DataFrame) -> DataFrame:
    """For each person the number of ids and of rows to remove from each table.

    ``doubtful_rows`` counts partner A rows without an id of their own (null or
    shared) that have the name words and birth date of a row to remove.  They
    stay, for review.
    """
    report = ids.groupBy("person_id").agg(F.count("*").alias("ids"))
    for name, table in (("a_rows", a), ("b_rows", b), ("update_rows", updates), ("final_rows", final)):
        rows = table.groupBy("USER_ID").agg(F.count("*").alias("n"))
        report = report.join(ids.join(rows, "USER_ID").groupBy("person_id").agg(F.sum("n").alias(name)), "person_id", "left")
    nobodys = a.where("USER_ID is null").unionByName(a.join(F.broadcast(shared), "USER_ID", "left_semi"))
    doubtful = persons(nobodys, "USER_ID").where("person is not null").groupBy("person").agg(F.count("*").alias("n"))
    removed = persons(a.select("USER_ID", "NAME", "DOB").unionByName(b.select("USER_ID", "NAME", "DOB")).join(ids, "USER_ID"), "person_id").distinct()
    alike = removed.join(doubtful, "person").groupBy("person_id").agg(F.sum("n").alias("doubtful_rows"))
    return report.join(alike, "person_id", "left").na.fill(0)


def erase(spark: SparkSession, tables: UserTables, requests: DataFrame) -> DataFrame:
    """Remove the people behind the requested ids (``USER_ID``) from all tables; returns the report.

    A run that died earlier is finished first, and its people are in the
    report too.  One run at a time may erase.
    """
    names = tables.a, tables.b, tables.updates, tables.final
    for name in names:
        if not attach_table(spark, name, tables.path(name)):
            raise ValueError(f"table {name} does not exist")
    requests = cut_lineage(requests.select("USER_ID"))
    log = f"{tables.folder}/erasures"

    def finish(run: int) -> DataFrame:
        ids = spark.read.parquet(f"{log}/{run}/ids").select("USER_ID")
        for name in names:
            rows = spark.table(name)
            replace_load(rows.join(ids, "USER_ID", "left_anti"), name, rows.schema, tables.path(name))
            empty_replaced(spark, tables.path(name))
        spark.createDataFrame([(run, True)], LOG_SCHEMA).write.mode("append").parquet(f"{log}/log")
        return spark.read.parquet(f"{log}/{run}/report")

    last, finished = _last_run(spark, f"{log}/log")
    earlier = None
    if not finished:
        earlier = finish(last)
        requests = requests.join(spark.read.parquet(f"{log}/{last}/ids"), "USER_ID", "left_anti")

    run = last + 1
    a, b, updates, final = (spark.table(name) for name in names)
    shared = cut_lineage(shared_ids(a))
    people(spark, b, requests, shared).write.mode("overwrite").parquet(f"{log}/{run}/ids")
    ids = spark.read.parquet(f"{log}/{run}/ids")
    erasure_report(ids, a, b, updates, final, shared).write.mode("overwrite").parquet(f"{log}/{run}/report")
    spark.createDataFrame([(run, False)], LOG_SCHEMA).write.mode("append").parquet(f"{log}/log")
    report = finish(run)
    return earlier.unionByName(report) if earlier else report


def _last_run(spark: SparkSession, log: str) -> tuple[int, bool]:
    """The number of the last run and whether it was finished."""
    try:
        runs = spark.read.schema(LOG_SCHEMA).parquet(log)
    except AnalysisException:  # nothing erased yet
        return 0, True
    last = runs.groupBy("run").agg(F.max("finished").alias("finished")).orderBy(F.desc("run")).first()
    return (last.run, last.finished) if last else (0, True)
