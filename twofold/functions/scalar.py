"""Caller-supplied per-value functions."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType


def apply_scalar(c: Column | str, fn: Callable[[Any], Any], return_type: DataType | str = StringType()) -> Column:
    """Apply ``fn`` to every value of a column, nulls included.

    This is the slow path for callers' own rules: the function runs in Python
    workers over Arrow batches.  The library's own cleaning rules are built-in
    expressions instead.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.udf(fn, return_type, useArrow=True)(c)
