"""Type alignment between two sources before they are stacked or coalesced.

Under ANSI mode Spark casts a text side to the other side's type and fails on
bad values.  Align first instead: numbers widen with numbers, anything else
meets as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
)

_INTEGRAL_RANK = {ByteType: 0, ShortType: 1, IntegerType: 2, LongType: 3}


def common_type(a: DataType, b: DataType) -> DataType:
    """The type two columns meet in: the wider number, or text.

    Types that differ only in nullability are the same type.
    """
    if a.simpleString() == b.simpleString():
        return a
    if isinstance(a, NumericType) and isinstance(b, NumericType):
        if type(a) in _INTEGRAL_RANK and type(b) in _INTEGRAL_RANK:
            return a if _INTEGRAL_RANK[type(a)] >= _INTEGRAL_RANK[type(b)] else b
        if isinstance(a, DecimalType) or isinstance(b, DecimalType):
            return DoubleType()
        if isinstance(a, (FloatType, DoubleType)) or isinstance(b, (FloatType, DoubleType)):
            return DoubleType()
    return StringType()


def nan_to_null(c: Column, t: DataType) -> Column:
    """NaN is a missing value, not a number: make it null for floating columns."""
    if isinstance(t, (FloatType, DoubleType)):
        return F.when(~F.isnan(c), c)
    return c


def align_types(a: DataFrame, b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast the columns both frames share to a common type, by name."""
    ta = {f.name: f.dataType for f in a.schema.fields}
    tb = {f.name: f.dataType for f in b.schema.fields}
    casts_a, casts_b = {}, {}
    for name in ta.keys() & tb.keys():
        t = common_type(ta[name], tb[name])
        if ta[name].simpleString() != t.simpleString():
            casts_a[name] = F.col(name).cast(t)
        if tb[name].simpleString() != t.simpleString():
            casts_b[name] = F.col(name).cast(t)
    if casts_a:
        a = a.withColumns(casts_a)
    if casts_b:
        b = b.withColumns(casts_b)
    return a, b
