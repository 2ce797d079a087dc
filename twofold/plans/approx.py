"""Cheap estimates from compact sketches, and reproducible samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twofold.plans.analytics import tidy_label

# HyperLogLog precision for overlap estimates: 2^21 registers keeps the
# inclusion-exclusion error well under one percent of the union.
OVERLAP_LG_K = 21


def approx_distinct_users_by_country(b: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per partner B country: exact rows and an HLL++ estimate of distinct ids."""
    return (b.groupBy(tidy_label(F.col("COUNTRY")).alias("country"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("USER_ID", rsd).cast("double").alias("approx_users")))


def approx_age_quantiles(final: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per gender: exact rows and approximate age quartiles and 90th percentile.

    ``percentile_approx`` returns values that occur in the group, with rank
    error at most ``rows / accuracy``.
    """
    q = F.percentile_approx("AGE", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (final.groupBy(F.col("GENDER").alias("gender"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("gender", "rows", *[F.col("q")[i].cast("bigint").alias(n)
                                        for i, n in enumerate(("p25", "p50", "p75", "p90"))]))


def approx_source_overlap(a: DataFrame, b: DataFrame, lg_k: int = OVERLAP_LG_K) -> DataFrame:
    """Estimated ids in A only, B only, both and either, from one HLL sketch per source.

    Each source is summarised by a sketch of its non-null ids (merged map-side);
    the union comes from merging the two sketches and the rest by
    inclusion-exclusion.  No join of the ids is made.
    """
    sa = a.where(F.col("USER_ID").isNotNull()).agg(F.hll_sketch_agg("USER_ID", lg_k).alias("s"))
    sb = b.where(F.col("USER_ID").isNotNull()).agg(F.hll_sketch_agg("USER_ID", lg_k).alias("s"))
    sketches = sa.select(F.lit("A").alias("src"), "s").unionByName(sb.select(F.lit("B").alias("src"), "s"))
    est = sketches.agg(
        F.max(F.when(F.col("src") == "A", F.hll_sketch_estimate("s"))).cast("double").alias("na"),
        F.max(F.when(F.col("src") == "B", F.hll_sketch_estimate("s"))).cast("double").alias("nb"),
        F.hll_sketch_estimate(F.hll_union_agg("s")).cast("double").alias("nu"),
    )
    both = F.greatest(F.col("na") + F.col("nb") - F.col("nu"), F.lit(0.0))
    rows = [("a_only", F.col("nu") - F.col("nb")), ("b_only", F.col("nu") - F.col("na")),
            ("both", both), ("union", F.col("nu"))]
    structs = [F.struct(F.lit(n).alias("category"), F.greatest(v, F.lit(0.0)).alias("estimate")) for n, v in rows]
    return est.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def stratified_sample(df: DataFrame, stratum: str, key: str, k: int = 100, seed: int = 42,
                      buckets: int = 1024) -> DataFrame:
    """``min(k, n)`` distinct keys per stratum, uniformly without replacement.

    Each key gets a seeded 64-bit hash; the ``k`` smallest hashes per stratum
    are the sample, so one seed always gives one sample.  Ranking runs in two
    exact stages: first within ``buckets`` hash buckets per stratum (no task
    holds a whole stratum), then over the at most ``k * buckets`` survivors.
    """
    ids = df.where(F.col(key).isNotNull()).select(stratum, key).distinct()
    h = ids.withColumn("__h", F.xxhash64(F.lit(seed), F.col(key)))
    h = h.withColumn("__b", F.pmod(F.col("__h"), F.lit(buckets)))
    w1 = Window.partitionBy(stratum, "__b").orderBy("__h", key)
    stage1 = h.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k)
    w2 = Window.partitionBy(stratum).orderBy("__h", key)
    return (stage1.withColumn("__r", F.row_number().over(w2)).where(F.col("__r") <= k)
            .select(stratum, key))
