"""Equi-joins of the two partner sources, with hot keys split off.

Partner data has hot keys: a shared walk-in account can hold a large share of
one side's rows while the other side holds it once.  A plain sort-merge join
sends all rows of such a key to one task.  :func:`equi_join` counts both
sides' rows per key first (a map-side combined aggregate, one small row per
key), takes the few keys above a share of either side, and joins those apart:

* if one side's rows for the hot keys are few (a checked row count), they are
  broadcast and the other side's join where they lie, with no shuffle, unless
  they make many pairs each: then they are first dealt evenly over the tasks;
* otherwise both sides of the hot keys are salted: left rows spread over
  ``buckets`` salts, right rows are copied once per salt.

The remaining keys take the ordinary shuffle join, which AQE may still turn
into a broadcast or split further.  Every pair is produced exactly once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

# Defaults for hot-key handling.
HOT_SHARE = 0.01          # a key holding this share of either side's rows is hot ...
MIN_HOT_ROWS = 1000       # ... if it also holds at least this many rows
BROADCAST_ROWS = 200_000  # hot right rows up to this count are broadcast
ROWS_PER_SALT = 200_000   # target left rows per salt bucket when salting
PAIRS_PER_ROW = 10        # rows with more pairs each than this, on average, are dealt over tasks ...
PAIRS_PER_TASK = 4_000_000  # ... of about so many pairs


def _hot_predicate(c: Column, keys: list) -> Column:
    values = [k for k in keys if k is not None]
    cond = c.isin(*values) if values else F.lit(False)
    if any(k is None for k in keys):
        cond = cond | c.isNull()
    return F.coalesce(cond, F.lit(False))


def hot_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str, share: float = HOT_SHARE,
             min_rows: int = MIN_HOT_ROWS) -> list[tuple]:
    """Keys holding at least ``share`` of a side's rows (and ``min_rows``), largest first.

    Returns ``(key, left rows, right rows)``, at most ``2 / share`` of them.
    Null is a key like any other, and hot from ``min_rows`` rows on.
    One job: both sides' key columns are counted per key (combined map-side,
    so the shuffle carries one small row per key and task), and the left
    total comes from a scalar subquery.
    """
    keys = (left.select(F.col(left_key).alias("__k"), F.lit(1).alias("__l"), F.lit(0).alias("__r"))
            .unionByName(right.select(F.col(right_key).cast(left.schema[left_key].dataType).alias("__k"),
                                      F.lit(0).alias("__l"), F.lit(1).alias("__r"))))

    def hot(count: str, side: DataFrame) -> Column:
        total = side.agg(F.count(F.lit(1))).scalar()
        return F.col(count) >= F.when(F.col("__k").isNull(), F.lit(min_rows)).otherwise(F.greatest(F.lit(min_rows), F.ceil(total * F.lit(share))))

    rows = (keys.groupBy("__k").agg(F.sum("__l").alias("l"), F.sum("__r").alias("r"))
            .where(hot("l", left) | hot("r", right))
            .orderBy(F.col("l").desc())
            .collect())
    return [(r[0], r[1], r[2]) for r in rows]


def _deal_out(rows: DataFrame, n_rows: int, n_pairs: int) -> DataFrame:
    """Spread the few rows that make up very many pairs, so that no task has most of them.

    The shuffle also ends the computation of their columns, which a broadcast
    join would otherwise repeat for every pair.
    """
    if n_pairs <= PAIRS_PER_ROW * n_rows:
        return rows
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_pairs // PAIRS_PER_TASK)))


def equi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              null_safe: bool = True, skew: bool = True, share: float = HOT_SHARE,
              min_rows: int = MIN_HOT_ROWS, broadcast_rows: int = BROADCAST_ROWS,
              rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Inner join on ``left_key = right_key`` (null-safe by default), hot keys split off.

    Output columns are ``left``'s then ``right``'s; the key columns must have
    distinct names.
    """
    if not null_safe:
        left = left.where(F.col(left_key).isNotNull())
        right = right.where(F.col(right_key).isNotNull())

    def cond(l_df: DataFrame, r_df: DataFrame) -> Column:
        lk, rk = l_df[left_key], r_df[right_key]
        return lk.eqNullSafe(rk) if null_safe else lk == rk

    out_cols = left.columns + right.columns
    if not skew:
        return left.join(right, cond(left, right), "inner").select(*out_cols)

    hot = hot_keys(left, right, left_key, right_key, share=share, min_rows=min_rows)
    if not hot:
        return left.join(right, cond(left, right), "inner").select(*out_cols)
    keys = [k for k, _, _ in hot]
    l_hot = left.where(_hot_predicate(F.col(left_key), keys))
    l_cold = left.where(~_hot_predicate(F.col(left_key), keys))
    r_hot = right.where(_hot_predicate(F.col(right_key), keys))
    r_cold = right.where(~_hot_predicate(F.col(right_key), keys))

    n_pairs = sum(n * r for _, n, r in hot)
    cold = l_cold.join(r_cold, cond(l_cold, r_cold), "inner").select(*out_cols)
    if sum(r for _, _, r in hot) <= broadcast_rows:
        l_hot = _deal_out(l_hot, sum(n for _, n, _ in hot), n_pairs)
        hot_pairs = l_hot.join(F.broadcast(r_hot), cond(l_hot, r_hot), "inner").select(*out_cols)
    elif sum(n for _, n, _ in hot) <= broadcast_rows:
        r_hot = _deal_out(r_hot, sum(r for _, _, r in hot), n_pairs)
        hot_pairs = F.broadcast(l_hot).join(r_hot, cond(l_hot, r_hot), "inner").select(*out_cols)
    else:
        biggest = max(n for _, n, _ in hot)
        buckets = max(2, min(4096, int(math.ceil(biggest / rows_per_salt))))
        salt = "__salt"
        l_s = l_hot.withColumn(salt, F.pmod(F.xxhash64(*left.columns), F.lit(buckets)))
        r_s = r_hot.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)).cast("array<bigint>")))
        hot_pairs = (
            l_s.join(r_s, cond(l_s, r_s) & (l_s[salt] == r_s[salt]), "inner")
            .select(*[l_s[c] for c in left.columns], *[r_s[c] for c in right.columns])
        )
    return cold.unionByName(hot_pairs)


def check_key_types(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> None:
    """A text key never matches a numeric key; refuse the join instead of casting."""
    lt, rt = left.schema[left_key].dataType, right.schema[right_key].dataType
    if lt != rt and (isinstance(lt, StringType) != isinstance(rt, StringType)):
        if isinstance(lt, (StringType, NumericType)) and isinstance(rt, (StringType, NumericType)):
            raise TypeError(f"join key {left_key} is {lt.simpleString()} on the left and {rt.simpleString()} on the right")


def inner_join_suffixed(left: DataFrame, right: DataFrame, on: str = "USER_ID",
                        suffixes: tuple[str, str] = ("_SRC_CSV", "_SRC_XLSX"),
                        null_safe: bool = True, skew: bool = True, **skew_options) -> DataFrame:
    """Inner equi-join on ``on``, many-to-many, one key column out.

    Only non-key columns present on both sides get a suffix; the others keep
    their names.  Null keys match each other unless ``null_safe`` is false
    (many null keys then multiply like any repeated key).
    """
    check_key_types(left, right, on, on)
    overlap = [c for c in left.columns if c in right.columns and c != on]
    left_r = left.withColumnsRenamed({c: c + suffixes[0] for c in overlap})
    rkey = f"__{on}_right"
    right_r = right.withColumnsRenamed({**{c: c + suffixes[1] for c in overlap}, on: rkey})
    joined = equi_join(left_r, right_r, on, rkey, null_safe=null_safe, skew=skew, **skew_options)
    return joined.drop(rkey)
