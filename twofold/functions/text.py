"""Text cleaning as built-in Column expressions (JVM side, codegen friendly).

Only ``name_key`` needs Python: Spark has no Unicode NFC normalisation or
case folding, so it runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Cell values that count as missing, as the delimited-file readers of the
# partner exports treat them (exact, case-sensitive matches).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Leading or trailing white space: any Unicode white space plus the
# separator controls U+001C..U+001F, the set Python's str.strip() removes.
EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
INNER_SPACE = r"(?U)[\s\x1c-\x1f]+"

# Gender lookup: normalised spelling -> code; everything else becomes "O".
GENDER_CODES = {"male": "M", "m": "M", "female": "F", "f": "F"}
GENDER_DEFAULT = "O"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the value is null or exactly a missing-value token."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_tokens(c: Column | str) -> Column:
    """Null for missing-value tokens; other text is kept as written."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(_col(c).cast("string"), EDGE_SPACE, "")


def normalize_token(c: Column | str) -> Column:
    """Comparison token: text, edge white space removed, lower-cased."""
    return F.lower(strip_edges(c))


def recode_with_default(c: Column | str, mapping: Mapping[str, str], default: str | None) -> Column:
    """Look the value up in ``mapping``; misses and nulls get ``default``.

    A literal map lookup: the value is referenced once, so the expression stays
    small wherever the optimizer inlines it.
    """
    if not mapping:
        return F.lit(default)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, _col(c)), F.lit(default))


def standardize_gender(c: Column | str) -> Column:
    """Free-text gender to ``M``, ``F`` or ``O``; null and unknown spellings give ``O``."""
    return recode_with_default(normalize_token(c), GENDER_CODES, GENDER_DEFAULT)


def email_key(c: Column | str) -> Column:
    """E-mail comparison key: edge white space removed, lower-cased; missing gives null."""
    k = F.lower(null_tokens(strip_edges(c)))
    return F.when(k != "", k)


@pandas_udf(StringType())
def _casefold_nfc(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFC").str.casefold()


def _folded(text: Column) -> Column:
    k = F.regexp_replace(strip_edges(_casefold_nfc(text)), INNER_SPACE, " ")
    return F.when(k != "", k)


def name_key(c: Column | str) -> Column:
    """Name comparison key: Unicode NFC and case folding, trimmed, inner runs of
    white space collapsed to one space.  Null, token and empty names give null."""
    return _folded(null_tokens(strip_edges(c)))


def name_words(c: Column | str) -> Column:
    """The words of a name's key in alphabetical order, joined by spaces.

    Commas separate words, so ``Last, First`` equals ``First Last``.  Null, token
    and names without words give null.
    """
    words = _folded(F.replace(null_tokens(strip_edges(c)), F.lit(","), F.lit(" ")))
    return F.array_join(F.array_sort(F.split(words, " ")), " ")
