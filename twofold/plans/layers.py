"""The two layers every run derives from the partner sources.

RAW keeps every cleaned row of both sources.  FINAL matches the two sources
by user id, resolves each field by source priority (partner A first), and
keeps the pairs older than 18.  FINAL is built from the sources, not from RAW.

Birth dates are read under one format for a whole layer unless an explicit
format list is passed: the format is chosen from the first non-null value in
row order.  That choice is a scalar subquery (a ``min_by`` aggregate over the
row positions), so each layer stays one lazy plan with no driver round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from twofold.context import RunClock
from twofold.functions.dates import (
    DEFAULT_FORMATS,
    age_in_years,
    clean_date_text,
    format_dmy,
    infer_date_format,
    parse_clean_lenient,
    parse_clean_with_format,
)
from twofold.functions.text import GENDER_DEFAULT, null_tokens, standardize_gender
from twofold.operators.joins import inner_join_suffixed
from twofold.operators.resolve import (
    SUFFIXES,
    prefer_source_column,
    resolve_required_column,
)
from twofold.operators.rows import audit_stamp, filter_eligible, select_columns
from twofold.operators.union import union_by_name

RAW_COLUMNS = ["USER_ID", "NAME", "GENDER", "DOB", "CITY", "EMAIL", "COUNTRY", "AGE", "LOAD_TIMESTAMP"]
FINAL_COLUMNS = ["USER_ID", "NAME", "EMAIL", "GENDER", "DOB", "AGE", "LOAD_TIMESTAMP"]

RAW_SCHEMA = StructType([
    StructField("USER_ID", LongType()), StructField("NAME", StringType()),
    StructField("GENDER", StringType()), StructField("DOB", StringType()),
    StructField("CITY", StringType()), StructField("EMAIL", StringType()),
    StructField("COUNTRY", StringType()), StructField("AGE", LongType()),
    StructField("LOAD_TIMESTAMP", TimestampNTZType()),
])
FINAL_SCHEMA = StructType([
    StructField("USER_ID", LongType()), StructField("NAME", StringType()),
    StructField("EMAIL", StringType()), StructField("GENDER", StringType()),
    StructField("DOB", StringType()), StructField("AGE", LongType()),
    StructField("LOAD_TIMESTAMP", TimestampNTZType()),
])

POS = "__pos"


def positioned(df: DataFrame, order: tuple[str, ...] | None, rank: int) -> DataFrame:
    """Add the row position struct (source rank, then the order columns)."""
    if order is None:
        return df.withColumn(POS, F.struct(F.lit(rank).alias("src")))
    return df.withColumn(POS, F.struct(F.lit(rank).alias("src"),
                                       *[F.col(c).cast("string").alias(f"p{i}") if i == 0 else
                                         F.col(c).cast("bigint").alias(f"p{i}")
                                         for i, c in enumerate(order)]))


def _token_nulled(df: DataFrame, skip: set[str]) -> list[Column]:
    cols = []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        c = F.col(f.name)
        cols.append(null_tokens(c).alias(f.name) if isinstance(f.dataType, StringType) else c)
    return cols


def column_date_format(df: DataFrame, text_col: str, pos_col: str = POS,
                       formats: tuple[str, ...] = DEFAULT_FORMATS) -> Column:
    """Scalar subquery: the format named by the first non-null ``text_col`` in ``pos_col`` order."""
    first = df.where(F.col(text_col).isNotNull()).agg(F.min_by(F.col(text_col), F.col(pos_col)).alias("first"))
    return first.select(infer_date_format(F.col("first"), formats)).scalar()


def with_parsed_dob(df: DataFrame, text_col: str, out_col: str, date_formats: tuple[str, ...] | None,
                    ordered: bool) -> DataFrame:
    """Add ``out_col``, the parsed date of ``text_col``, in separate projections.

    The cleaned text and the format choice are their own columns, so each is
    computed once per row and the parse expression stays small for codegen.
    """
    if date_formats is None and not ordered:
        raise ValueError("a guessed date format needs row positions; pass order columns or date_formats")
    df = df.withColumn("__dob_clean", clean_date_text(F.col(text_col)))
    if date_formats is not None:
        return df.withColumn(out_col, parse_clean_lenient(F.col("__dob_clean"), date_formats)).drop("__dob_clean")
    df = df.withColumn("__fmt", column_date_format(df, text_col))
    return (df.withColumn(out_col, parse_clean_with_format(F.col("__dob_clean"), F.col("__fmt")))
            .drop("__dob_clean", "__fmt"))


def raw_layer(a: DataFrame, b: DataFrame, clock: RunClock,
              a_order: tuple[str, ...] | None = None, b_order: tuple[str, ...] | None = None,
              date_formats: tuple[str, ...] | None = None, source_col: str | None = None) -> DataFrame:
    """Every row of both sources, cleaned; none dropped, so the count is |A| + |B|.

    ``a`` and ``b`` carry upper-case business columns (``USER_ID``, ``NAME``,
    ``GENDER``, ``DOB`` and any of ``CITY``, ``EMAIL``, ``COUNTRY``) plus the
    order columns named by ``a_order``/``b_order``, which give each row's
    position for the date-format choice.  With ``date_formats`` each value is
    parsed on its own and no order is needed.  ``source_col`` names an extra
    last column holding ``A`` or ``B``, the source of each row.
    """
    for name, src in (("GENDER", (a, b)), ("DOB", (a, b))):
        if not any(name in s.columns for s in src):
            raise ValueError(f"neither source has a {name} column")
    skip_a = set(a_order or ()) | {POS}
    skip_b = set(b_order or ()) | {POS}
    pa = positioned(a, a_order, 0)
    pb = positioned(b, b_order, 1)
    ua = pa.select(*_token_nulled(pa, skip_a), POS)
    ub = pb.select(*_token_nulled(pb, skip_b), POS)
    u = union_by_name(ua, ub)
    ordered = a_order is not None and b_order is not None
    u = with_parsed_dob(u, "DOB", "__dob", date_formats, ordered)
    out = u.select(
        *[(F.col(c) if c in u.columns else F.lit(None).cast(RAW_SCHEMA[c].dataType)).alias(c)
          for c in ("USER_ID", "NAME")],
        standardize_gender(F.col("GENDER") if "GENDER" in u.columns else F.lit(None)).alias("GENDER"),
        "__dob",
        *[(F.col(c) if c in u.columns else F.lit(None).cast("string")).alias(c)
          for c in ("CITY", "EMAIL", "COUNTRY")],
        F.when(F.col(POS)["src"] == 0, F.lit("A")).otherwise(F.lit("B")).alias("__source"),
    )
    out = out.select(
        F.col("USER_ID").cast("bigint").alias("USER_ID"), "NAME", "GENDER",
        format_dmy("__dob").alias("DOB"), "CITY", "EMAIL", "COUNTRY",
        age_in_years("__dob", clock.as_of).alias("AGE"), "__source",
    )
    out = audit_stamp(out, clock)
    if source_col:
        return select_columns(out.withColumnRenamed("__source", source_col), RAW_COLUMNS + [source_col])
    return select_columns(out, RAW_COLUMNS)


def first_resolved_value(pa: DataFrame, pb: DataFrame, a_col: str | None, b_col: str | None,
                         key: str = "USER_ID", null_safe: bool = True) -> DataFrame:
    """One row, ``v``: the resolved value (A's unless null, else B's) of the first
    matched pair, in pair order (A position, then B position), whose value is not null.

    Computed from one row per key and side instead of the pairs themselves: for
    a key, the first such pair is either the first A row with a value paired with
    the key's first B row, or the first A row without one paired with the first
    B row with a value.  Per-key aggregates are combined map-side, so hot keys
    cost one row and the pair join is never run twice.
    """
    def agg_a(df: DataFrame) -> DataFrame:
        v = null_tokens(F.col(a_col)) if a_col else F.lit(None).cast("string")
        return df.groupBy(F.col(key).alias("__k")).agg(
            F.min(F.when(v.isNotNull(), F.struct(F.col("__apos").alias("p"), v.alias("v")))).alias("a_with"),
            F.min(F.when(v.isNull(), F.col("__apos"))).alias("a_without"))

    def agg_b(df: DataFrame) -> DataFrame:
        v = null_tokens(F.col(b_col)) if b_col else F.lit(None).cast("string")
        return df.groupBy(F.col(key).alias("__kb")).agg(
            F.min(F.col("__bpos")).alias("b_first"),
            F.min(F.when(v.isNotNull(), F.struct(F.col("__bpos").alias("p"), v.alias("v")))).alias("b_with"))

    ka, kb = agg_a(pa), agg_b(pb)
    cond = ka["__k"].eqNullSafe(kb["__kb"]) if null_safe else (ka["__k"] == kb["__kb"])
    j = ka.join(kb, cond, "inner")
    first = F.when(F.col("a_with").isNotNull(),
                   F.struct(F.col("a_with")["p"].alias("ap"), F.col("b_first").alias("bp"),
                            F.col("a_with")["v"].alias("v")))
    second = F.when(F.col("a_without").isNotNull() & F.col("b_with").isNotNull(),
                    F.struct(F.col("a_without").alias("ap"), F.col("b_with")["p"].alias("bp"),
                             F.col("b_with")["v"].alias("v")))
    best = j.select(F.least(first, second).alias("c")).agg(F.min("c").alias("c"))
    return best.select(F.col("c")["v"].alias("v"))


def first_pair_date_format(pa: DataFrame, pb: DataFrame, a_col: str | None, b_col: str | None,
                           null_safe: bool = True, formats: tuple[str, ...] = DEFAULT_FORMATS) -> Column:
    """Scalar subquery: the date format named by the first matched pair's resolved date text."""
    first = first_resolved_value(pa, pb, a_col, b_col, null_safe=null_safe)
    return first.select(infer_date_format(F.col("v"), formats)).scalar()


def matched_pairs(a: DataFrame, b: DataFrame, a_order: tuple[str, ...] | None = None,
                  b_order: tuple[str, ...] | None = None, null_keys_match: bool = True,
                  suffixes: tuple[str, str] = SUFFIXES, skew: bool = True, **skew_options) -> DataFrame:
    """Every A row paired with every B row of equal ``USER_ID`` (null-safe by default).

    Carries ``__apos``/``__bpos`` position structs when orders are given.
    """
    pa = positioned(a, a_order, 0).withColumnRenamed(POS, "__apos")
    pb = positioned(b, b_order, 1).withColumnRenamed(POS, "__bpos")
    keep_a = [c for c in pa.columns if c not in (a_order or ())]
    keep_b = [c for c in pb.columns if c not in (b_order or ())]
    return inner_join_suffixed(pa.select(*keep_a), pb.select(*keep_b), "USER_ID", suffixes,
                               null_safe=null_keys_match, skew=skew, **skew_options)


# The birth date as cleaned for each row: whether it is given, then its forms.
BORN = {"__given": "boolean", "__date": "date", "__text": "string", "__age": "bigint"}


def _with_clean_values(df: DataFrame, clock: RunClock, date_formats: tuple[str, ...] | None, fmt: Column | None) -> DataFrame:
    """Add ``__gender``, null only where the text is missing, and the columns of ``BORN``; null missing-value tokens in NAME and EMAIL.

    A pair takes each from one of its rows, so rows are cleaned before they are
    paired: a key with many rows on both sides costs its rows, not its pairs.
    Plain columns, not a struct, keep each pair cheap.
    """
    def text(name: str) -> Column:
        return null_tokens(name) if isinstance(df.schema[name].dataType, StringType) else F.col(name).cast("string")

    df = df.withColumns({c: null_tokens(c) for c in ("NAME", "EMAIL") if c in df.columns and isinstance(df.schema[c].dataType, StringType)})
    if "GENDER" in df.columns:
        df = df.withColumn("__gender", F.when(text("GENDER").isNotNull(), standardize_gender(text("GENDER"))))
    if "DOB" in df.columns:
        df = df.withColumn("__clean", clean_date_text(text("DOB")))
        if fmt is None:
            date = parse_clean_lenient(F.col("__clean"), date_formats)
        else:
            df = df.withColumn("__fmt", fmt)
            date = parse_clean_with_format(F.col("__clean"), F.col("__fmt"))
        df = df.withColumn("__date", date).withColumns({
            "__given": text("DOB").isNotNull(), "__text": format_dmy("__date"), "__age": age_in_years("__date", clock.as_of)}).drop("__clean", "__fmt")
    return df


def _clean_sources(a: DataFrame, b: DataFrame, clock: RunClock, a_order: tuple[str, ...] | None, b_order: tuple[str, ...] | None,
                   date_formats: tuple[str, ...] | None, null_keys_match: bool = True) -> tuple[DataFrame, DataFrame]:
    """Both sources with their clean values, dates read under the formats given or that of the first pair."""
    fmt = None
    if date_formats is None:
        if a_order is None or b_order is None:
            raise ValueError("a guessed date format needs row positions; pass order columns or date_formats")
        pa = positioned(a, a_order, 0).withColumnRenamed(POS, "__apos")
        pb = positioned(b, b_order, 1).withColumnRenamed(POS, "__bpos")
        fmt = first_pair_date_format(pa, pb, "DOB" if "DOB" in a.columns else None,
                                     "DOB" if "DOB" in b.columns else None, null_safe=null_keys_match)
    return _with_clean_values(a, clock, date_formats, fmt), _with_clean_values(b, clock, date_formats, fmt)


def resolved_pairs(a: DataFrame, b: DataFrame, clock: RunClock,
                   a_order: tuple[str, ...] | None = None, b_order: tuple[str, ...] | None = None,
                   date_formats: tuple[str, ...] | None = None, name_policy: str = "coalesce",
                   null_keys_match: bool = True, suffixes: tuple[str, str] = SUFFIXES,
                   skew: bool = True, extra: dict[str, Column] | None = None, **skew_options) -> DataFrame:
    """Matched pairs with every FINAL field resolved and AGE computed, before the age filter.

    Also carries ``__dob`` (the parsed birth date) and the position structs.
    Coalescing comes before cleaning: A's ``Unknown`` beats B's ``Male``.
    """
    a, b = _clean_sources(a, b, clock, a_order, b_order, date_formats, null_keys_match)
    return pair_clean_rows(a, b, a_order, b_order, name_policy, null_keys_match, suffixes, skew, extra, **skew_options)


def clean_rows(df: DataFrame, clock: RunClock, date_formats: tuple[str, ...] = DEFAULT_FORMATS) -> DataFrame:
    """The columns of a source that :func:`pair_clean_rows` needs, cleaned, so that rows paired more than once are cleaned once."""
    df = _with_clean_values(df, clock, date_formats, None)
    return df.select(*(c for c in ("USER_ID", "NAME", "EMAIL", "__gender", *BORN) if c in df.columns))


def pair_clean_rows(a: DataFrame, b: DataFrame, a_order: tuple[str, ...] | None = None, b_order: tuple[str, ...] | None = None,
                    name_policy: str = "coalesce", null_keys_match: bool = True, suffixes: tuple[str, str] = SUFFIXES,
                    skew: bool = True, extra: dict[str, Column] | None = None, **skew_options) -> DataFrame:
    """:func:`resolved_pairs` of two sources whose rows are clean already."""
    j = matched_pairs(a, b, a_order, b_order, null_keys_match, suffixes, skew, **skew_options)

    def born(name: str) -> Column:
        left, right = (name + s for s in suffixes)
        if left in j.columns:
            return F.when(F.col("__given" + suffixes[0]), F.col(left)).otherwise(F.col(right))
        return F.col(name) if name in j.columns else F.lit(None).cast(BORN[name])

    gender = [F.col(c) for c in ("__gender" + suffixes[0], "__gender" + suffixes[1], "__gender") if c in j.columns]

    if name_policy == "coalesce":
        name = resolve_required_column(j, "NAME", suffixes, tokens=False)
    elif name_policy == "left":
        name = prefer_source_column(j, "NAME", suffixes, tokens=False)
    else:
        raise ValueError(f"unknown name_policy {name_policy!r}")
    email = resolve_required_column(j, "EMAIL", suffixes, tokens=False)
    return j.select(
        F.col("USER_ID").cast("bigint").alias("USER_ID"),
        name.alias("NAME"), email.alias("EMAIL"),
        F.coalesce(*gender, F.lit(GENDER_DEFAULT)).alias("GENDER"),
        F.struct("__apos", "__bpos").alias(POS),
        *[v.alias(k) for k, v in (extra or {}).items()],
        born("__date").alias("__dob"), born("__text").alias("DOB"), born("__age").alias("AGE"),
    )


def final_layer(a: DataFrame, b: DataFrame, clock: RunClock,
                a_order: tuple[str, ...] | None = None, b_order: tuple[str, ...] | None = None,
                date_formats: tuple[str, ...] | None = None, name_policy: str = "coalesce",
                null_keys_match: bool = True, suffixes: tuple[str, str] = SUFFIXES,
                threshold: int = 18, skew: bool = True, **skew_options) -> DataFrame:
    """One row per matched pair older than ``threshold``; identical rows stay.

    ``name_policy`` is ``"coalesce"`` (A's name unless null, then B's) or
    ``"left"`` (A's name column whenever A has one).  GENDER and DOB come from
    whichever sources have them; NAME and EMAIL must be in at least one.
    """
    r = resolved_pairs(a, b, clock, a_order, b_order, date_formats, name_policy,
                       null_keys_match, suffixes, skew, **skew_options)
    return select_columns(audit_stamp(filter_eligible(r, threshold), clock), FINAL_COLUMNS)


def final_row_count(a: DataFrame, b: DataFrame, clock: RunClock, a_order: tuple[str, ...] | None = None,
                    b_order: tuple[str, ...] | None = None, date_formats: tuple[str, ...] | None = None, threshold: int = 18) -> int:
    """How many rows :func:`final_layer` gives, counted from the rows of each key instead of their pairs.

    A pair is old enough by A's birth date, or by B's where A has none.
    """
    def per_key(df: DataFrame, side: str) -> DataFrame:
        given, age = (F.col("__given"), F.col("__age")) if "__age" in df.columns else (F.lit(False), F.lit(None).cast("bigint"))
        return df.select(F.col("USER_ID").alias(f"{side}_key"), given.alias("given"), age.alias("age")).groupBy(f"{side}_key").agg(
            F.count("*").alias(f"{side}_rows"), F.count_if(~F.col("given")).alias(f"{side}_undated"),
            F.count_if(F.col("age") > threshold).alias(f"{side}_older"))

    a, b = _clean_sources(a, b, clock, a_order, b_order, date_formats)
    keys = per_key(a, "a").join(per_key(b, "b"), F.col("a_key").eqNullSafe(F.col("b_key")))
    return keys.agg(F.coalesce(F.sum(F.expr("a_older * b_rows + a_undated * b_older")), F.lit(0))).first()[0]
