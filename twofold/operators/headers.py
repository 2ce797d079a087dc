"""Header normalisation for DataFrames whose column names come from files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def normalized_name(name: str) -> str:
    """Strip edge white space (Python's definition, Unicode included) and upper-case."""
    return name.strip().upper()


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its stripped, upper-cased name; inner spaces stay.

    Two columns that normalise to one name are an error, raised while the
    plan is built.
    """
    names = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for orig, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {orig!r} both normalise to {new!r}")
        seen[new] = orig
    return df.toDF(*names)
