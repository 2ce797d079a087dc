"""RAW and FINAL layers against their reference SQL, and the layer laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck
from twofold.jobs import layers as jobs
from twofold.context import PINNED_CLOCK
from twofold.functions.dates import DEFAULT_FORMATS
from twofold.jobs import reference_sql as ref
from twofold.plans.layers import final_layer, final_row_count
from twofold.sources.tables import A_ORDER, B_ORDER, read_table, source_a, source_b

CASES = [
    (jobs.raw_layer, ref.RAW_LAYER_SQL),
    (jobs.raw_layer_explicit_formats, ref.RAW_LAYER_EXPLICIT_FORMATS_SQL),
    (jobs.final_layer, ref.FINAL_LAYER_SQL),
    (jobs.final_layer_explicit_formats, ref.FINAL_LAYER_EXPLICIT_FORMATS_SQL),
    (jobs.final_layer_name_left, ref.FINAL_LAYER_NAME_LEFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_layer_matches_reference(spark, job, sql, scale):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_raw_count_is_sum_of_sources(spark, sf01):
    a = read_table(spark, sf01, "partner_a_users").count()
    b = read_table(spark, sf01, "partner_b_users").count()
    assert jobs.raw_layer(spark, sf01).count() == a + b


def test_final_has_no_python_udf_and_codegen(spark, sf001):
    plan = jobs.final_layer(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_final_gender_domain_and_age(spark, sf001):
    f = jobs.final_layer(spark, sf001)
    bad = f.where(~F.col("GENDER").isin("M", "F", "O") | (F.col("AGE") <= 18) | F.col("AGE").isNull())
    assert bad.count() == 0


def test_walk_in_id_is_split_off(spark, sf01):
    from twofold.operators.joins import hot_keys
    from twofold.sources.tables import source_a, source_b
    a, b = source_a(spark, sf01), source_b(spark, sf01)
    hot = hot_keys(a, b, "USER_ID", "USER_ID")
    heavy = a.groupBy("USER_ID").count().orderBy(F.col("count").desc()).first()
    assert hot and hot[0][0] == heavy["USER_ID"] and hot[0][1] == heavy["count"]
    assert hot[0][2] == b.where(F.col("USER_ID") == heavy["USER_ID"]).count()
    plan = jobs.final_layer(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and "broadcast" in plan.lower()


def test_rows_are_cleaned_before_they_are_paired(spark, sf001):
    plan = jobs.final_layer(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    above_the_join = plan[:plan.index("Join ")]
    assert "regexp_replace" not in above_the_join and "try_to_date" not in above_the_join and "date_format" not in above_the_join


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_final_rows_counted_by_key_equal_its_pairs(spark, scale):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    a, b = source_a(spark, folder), source_b(spark, folder)
    for sides in ((a, b), (a.drop("DOB"), b), (a, b.drop("DOB"))):
        want = final_layer(*sides, PINNED_CLOCK, A_ORDER, B_ORDER).count()
        assert final_row_count(*sides, PINNED_CLOCK, A_ORDER, B_ORDER) == want


def test_final_rows_are_counted_without_forming_pairs(spark):
    # Made-up rows without an id make 90 billion pairs, too many to form here.
    rows = spark.range(300_000).select(F.lit(None).cast("bigint").alias("USER_ID"), F.lit("1990-01-02").alias("DOB"))
    assert final_row_count(rows, rows, PINNED_CLOCK, date_formats=DEFAULT_FORMATS) == 300_000 ** 2
