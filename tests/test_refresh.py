"""Records and FINAL kept current from update files, against plain Python over the test tables."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck, rows_of_spark
from twofold.context import PINNED_CLOCK
from twofold.functions.text import MISSING_TOKENS
from twofold.jobs import streams as jobs
from twofold.operators.headers import normalize_headers
from twofold.plans import layers
from twofold.plans.matching import all_records
from twofold.plans.refresh import RefreshTables, applied_files, refresh_final
from twofold.sources.tables import partner_a, partner_b, read_table
from twofold.streaming import streams

TABLES = (("partner_a_users", "'A'", 0, "line_no", "NULL"), ("partner_b_users", "'B'", 0, "row_no", "email"), ("partner_updates", "source", 1, "line_no", "NULL"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rows(folder):
    """Partner, user, place in time, and fields of every row with an id."""
    for name, source, update, line, email in TABLES:
        columns = f"{source}, user_id, extracted_at, source_file, {line}, name, gender, dob, {email}"
        for s, i, at, file, n, *fields in duck(folder).execute(f"SELECT {columns} FROM read_parquet('{folder}/{name}.parquet')").fetchall():
            if i is not None:
                yield s, i, (at, update, file, n), fields


def expected_final(spark, folder):
    fields = {}
    for source, i, place, values in rows(folder):
        record = fields.setdefault((source, i), [((), None)] * 4)
        for k, v in enumerate(values):
            if v is not None and v not in MISSING_TOKENS:
                record[k] = max(record[k], (place, v))
    sides = [[(i, *(v for _, v in record)) for (s, i), record in fields.items() if s == source] for source in "AB"]
    schema = "USER_ID long, NAME string, GENDER string, DOB string, EMAIL string"
    a, b = (spark.createDataFrame(side, schema) for side in sides)
    return layers.final_layer(a.drop("EMAIL"), b, PINNED_CLOCK, date_formats=layers.DEFAULT_FORMATS)


def test_refreshed_final_holds_the_newest_values(spark, folder):
    want = rows_of_spark(expected_final(spark, folder))
    for _ in range(2):  # the second time there is nothing to apply
        assert rows_of_spark(jobs.update_files_refresh(spark, folder)) == want


def test_order_of_files_and_stopped_runs_make_no_difference(spark, folder, tmp_path):
    records = all_records(partner_a(spark, folder), partner_b(spark, folder), normalize_headers(read_table(spark, folder, "partner_updates")))
    name = f"twofold.refresh_test_{random.randrange(1 << 40)}"
    tables = RefreshTables(f"{name}_a", f"{name}_b", f"{name}_final", str(tmp_path))
    late = F.pmod(F.xxhash64("PLACE.file"), F.lit(2)) == 0
    assert refresh_final(records.where(late), tables, PINNED_CLOCK)
    # This run stops when it has stored partner A's records.
    broken = records.withColumn("EMAIL", F.when(F.col("SOURCE") == "B", F.raise_error(F.lit("stopped")).cast("string")))
    with pytest.raises(Exception, match="stopped"):
        refresh_final(broken, tables, PINNED_CLOCK)
    assert refresh_final(records, tables, PINNED_CLOCK)
    assert refresh_final(records, tables, PINNED_CLOCK) == 0
    assert rows_of_spark(spark.table(tables.final)) == rows_of_spark(expected_final(spark, folder))
    assert applied_files(spark, tables).agg(F.sum("rows")).first()[0] == records.count()


def test_streamed_latest_records_survive_late_files_and_restarts(spark, folder, tmp_path):
    want = {}
    for source, i, place, values in rows(folder):
        want[source, i] = max(want.get((source, i), ((), None)), (place, values), key=lambda x: x[0])
    paths = []
    for name, *_ in TABLES:
        paths.append(str(tmp_path / name))
    target, checkpoint = str(tmp_path / "target"), str(tmp_path / "checkpoint")
    for part in (1, 0):  # the later half of the rows arrives first
        for (name, *_), path in zip(TABLES, paths):
            table = read_table(spark, folder, name)
            half = F.when(F.month("extracted_at") > 6, 1).otherwise(0)
            table.where(half == part).coalesce(1).write.mode("append").parquet(path)
        streams.run_until_caught_up(streams.latest_record(spark, *paths, target, checkpoint, 1))
    assert not (tmp_path / "checkpoint" / "state").exists()  # no executor has to hold all users
    got = streams.read_latest_records(spark, target).collect()
    assert len(got) == len(want)
    for r in got:
        (at, _, file, line), (name, gender, dob, _) = want[r.source, r.user_id]
        assert (r.name, r.gender, r.dob, r.source_file, r.line_no, r.extracted_at.timestamp()) == (name, gender, dob, file, line, at.timestamp())
