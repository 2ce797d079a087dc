"""Row-level steps of a layer: eligibility, projection, stamping, conforming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twofold.context import RunClock


def filter_eligible(df: DataFrame, threshold: int = 18, age_col: str = "AGE") -> DataFrame:
    """Rows whose age is strictly above ``threshold``; null ages drop out."""
    return df.where(F.col(age_col) > F.lit(threshold))


def select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Exactly ``names``, in that order; a missing column fails while planning."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns missing for projection: {missing}")
    return df.select(*names)


def audit_stamp(df: DataFrame, clock: RunClock, name: str = "LOAD_TIMESTAMP") -> DataFrame:
    """Put the run's one load stamp on every row (a literal, folded by Catalyst)."""
    return df.withColumn(name, clock.load_ts_col())


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Fit rows to ``schema`` by column name, case-insensitively.

    Present columns are cast to the target type, absent ones are null, and a
    column the target lacks is an error raised before anything is written.
    """
    by_upper = {c.upper(): c for c in df.columns}
    targets = {f.name.upper() for f in schema.fields}
    unknown = [c for c in df.columns if c.upper() not in targets]
    if unknown:
        raise ValueError(f"columns unknown to the target: {unknown}")
    cols = []
    for f in schema.fields:
        src = by_upper.get(f.name.upper())
        c = F.col(src).cast(f.dataType) if src is not None else F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)
