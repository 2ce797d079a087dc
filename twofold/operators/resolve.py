"""Field resolution across the two sides of a suffixed join.

Which columns exist is known while the plan is built, so these functions
branch in Python and hand Catalyst one plain expression per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from twofold.functions.text import null_tokens

SUFFIXES = ("_SRC_CSV", "_SRC_XLSX")


def _present(df: DataFrame, name: str, suffixes: tuple[str, str]) -> list[str]:
    both = [name + s for s in suffixes if name + s in df.columns]
    if both:
        return both
    return [name] if name in df.columns else []


def _value(df: DataFrame, col_name: str, tokens: bool) -> Column:
    c = F.col(col_name)
    if tokens and isinstance(df.schema[col_name].dataType, StringType):
        return null_tokens(c)
    return c


def coalesce_sources(df: DataFrame, left: str, right: str, tokens: bool = True,
                     right_tokens: bool | None = None) -> Column:
    """Left value unless null (or a missing-value token), otherwise the right.

    ``right_tokens`` (default: as ``tokens``) decides whether a token on the
    right also counts as null or is returned as written.  Differing types meet
    as text (numbers widen), so no cast can fail.
    """
    lt, rt = df.schema[left].dataType, df.schema[right].dataType
    lv = _value(df, left, tokens)
    rv = _value(df, right, tokens if right_tokens is None else right_tokens)
    if lt != rt and not (isinstance(lt, NumericType) and isinstance(rt, NumericType)):
        lv, rv = lv.cast("string"), rv.cast("string")
    return F.coalesce(lv, rv)


def resolve_optional_column(df: DataFrame, name: str, suffixes: tuple[str, str] = SUFFIXES,
                            tokens: bool = True, right_tokens: bool | None = None) -> Column:
    """The field from whichever columns exist: both coalesced, one alone, or null text.

    ``tokens`` nulls missing-value tokens; when both sides have the column,
    ``right_tokens`` can keep the right side's tokens as written.
    """
    cols = _present(df, name, suffixes)
    if len(cols) == 2:
        return coalesce_sources(df, cols[0], cols[1], tokens, right_tokens)
    if len(cols) == 1:
        return _value(df, cols[0], tokens)
    return F.lit(None).cast("string")


def resolve_required_column(df: DataFrame, name: str, suffixes: tuple[str, str] = SUFFIXES,
                            tokens: bool = True, right_tokens: bool | None = None) -> Column:
    """As :func:`resolve_optional_column`, but a field in no source is an error,
    raised while the plan is built, before any data is read or written."""
    if not _present(df, name, suffixes):
        raise ValueError(f"required field {name} is in neither source")
    return resolve_optional_column(df, name, suffixes, tokens, right_tokens)


def prefer_source_column(df: DataFrame, name: str, suffixes: tuple[str, str] = SUFFIXES,
                         tokens: bool = True) -> Column:
    """The left source's column whenever the left has it at all, else the right's.

    A null (or token) on the left stays null: the right is not consulted.
    """
    for c in (name + suffixes[0], name, name + suffixes[1]):
        if c in df.columns:
            return _value(df, c, tokens)
    raise ValueError(f"required field {name} is in neither source")
