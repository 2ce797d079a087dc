"""Run context: the clock of one run and the shared folders a run writes to."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunClock:
    """Processing date and load stamp, read once per run.

    ``as_of`` is the date ages are computed at; ``load_ts`` is the naive UTC
    stamp, in whole seconds, put on every row loaded by the run.  Both layers
    of a run share one clock, so their stamps always agree.
    """

    as_of: dt.date
    load_ts: dt.datetime

    @classmethod
    def now(cls) -> "RunClock":
        """Read the wall clock once, in UTC."""
        now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
        return cls(as_of=now.date(), load_ts=now)

    @classmethod
    def at(cls, as_of: str, load_ts: str) -> "RunClock":
        """Clock from ISO text, e.g. ``RunClock.at("2026-02-09", "2026-02-09 02:42:25")``."""
        return cls(
            as_of=dt.date.fromisoformat(as_of),
            load_ts=dt.datetime.fromisoformat(load_ts).replace(microsecond=0),
        )

    def load_ts_col(self) -> Column:
        """The load stamp as a ``timestamp_ntz`` literal, independent of the session zone."""
        return F.lit(self.load_ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")

    def as_of_col(self) -> Column:
        return F.lit(self.as_of.isoformat()).cast("date")


# The processing date and load time of the documented reconciliation run; the
# registered jobs reproduce that run so their results can be checked.
PINNED_CLOCK = RunClock.at("2026-02-09", "2026-02-09 02:42:25")


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints, streaming state and their target tables below it.
    A cluster names this folder.  Where it is unset, the session's warehouse
    folder (``spark.sql.warehouse.dir``, shared storage on a cluster) holds a
    ``_twofold_shared`` folder instead.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_twofold_shared"
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write into the shared folder."""
    d = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d + "/rdd")
    return d


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder for this library's tables and state."""
    return "/".join([shared_dir(spark), "twofold", *parts])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` in the shared folder, computed once.

    ``DataFrame.checkpoint`` runs the plan once to count and again to write
    the files; persisting first makes the second pass read the cached blocks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint()
    finally:
        df.unpersist()
