"""Stacking sources by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from twofold.operators.types import align_types


def union_by_name(a: DataFrame, b: DataFrame) -> DataFrame:
    """All rows of both frames, matched by column name, duplicates kept.

    Columns one side lacks are null for its rows; the left's columns come
    first, then the right's new ones.  Shared columns are aligned to a common
    type first, so mixed text and numbers never fail a cast.  The plan is a
    plain ``Union``: no shuffle.
    """
    a, b = align_types(a, b)
    return a.unionByName(b, allowMissingColumns=True)
