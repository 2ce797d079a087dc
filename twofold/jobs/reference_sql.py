"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each constant is a plain query over the partner tables, registered as views
under their own names.  The test suite runs them next to the Spark jobs and
compares the results as multisets.  They restate the rules, not the plans:
the Spark jobs are built from DataFrame operators.
"""

from __future__ import annotations

from twofold.functions.text import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
# Python's white-space set (Unicode White_Space plus U+001C..U+001F) for RE2.
_WS = r"[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_DASH = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_SLASH = "^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"
_AS_OF = 20260209
_LOAD_TS = "TIMESTAMP '2026-02-09 02:42:25'"


def _nt(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _gender(c: str) -> str:
    return (f"(CASE lower({_trim(c)}) WHEN 'male' THEN 'M' WHEN 'm' THEN 'M' "
            f"WHEN 'female' THEN 'F' WHEN 'f' THEN 'F' ELSE 'O' END)")


def _ymd(t: str, sep: str) -> str:
    return (f"try_cast(split_part({t}, '{sep}', 1) || '-' || lpad(split_part({t}, '{sep}', 2), 2, '0') "
            f"|| '-' || lpad(split_part({t}, '{sep}', 3), 2, '0') AS DATE)")


def _parse(t: str, fmt: str | None) -> str:
    """Date from cleaned text ``t``; ``fmt`` is a SQL expression naming the chosen format."""
    ok_year = f"substr({t}, 1, 4) BETWEEN '1677' AND '2262'"
    allow = (lambda f: "TRUE") if fmt is None else (lambda f: f"({fmt} IS NULL OR {fmt} = '{f}')")
    return (f"(CASE WHEN regexp_full_match({t}, '{_DASH}') AND {allow('dash')} AND {ok_year} THEN {_ymd(t, '-')} "
            f"WHEN regexp_full_match({t}, '{_SLASH}') AND {allow('slash')} AND {ok_year} THEN {_ymd(t, '/')} END)")


def _fmt_of(t: str) -> str:
    return (f"(CASE WHEN regexp_full_match({t}, '{_DASH}') THEN 'dash' "
            f"WHEN regexp_full_match({t}, '{_SLASH}') THEN 'slash' END)")


def _age(d: str) -> str:
    return f"CAST(floor(({_AS_OF} - (year({d}) * 10000 + month({d}) * 100 + day({d}))) / 10000.0) AS BIGINT)"


def _raw_sql(explicit: bool) -> str:
    fmt_cte = "" if explicit else f""", fmt AS (
  SELECT {_fmt_of('t')} AS fmt FROM c WHERE dob IS NOT NULL ORDER BY src, f, l LIMIT 1
)"""
    parse = _parse("t", None if explicit else "fmt.fmt")
    join = "" if explicit else "LEFT JOIN fmt ON TRUE"
    return f"""
WITH u AS (
  SELECT 0 AS src, source_file AS f, line_no AS l, user_id, {_nt('name')} AS name, {_nt('gender')} AS gender,
         {_nt('dob')} AS dob, {_nt('city')} AS city, CAST(NULL AS VARCHAR) AS email, CAST(NULL AS VARCHAR) AS country
  FROM partner_a_users
  UNION ALL
  SELECT 1, source_file, row_no, user_id, {_nt('name')}, {_nt('gender')}, {_nt('dob')}, NULL,
         {_nt('email')}, {_nt('country')}
  FROM partner_b_users
), c AS (SELECT *, {_trim('dob')} AS t FROM u){fmt_cte}
, p AS (SELECT c.*, {parse} AS d FROM c {join})
SELECT user_id AS USER_ID, name AS NAME, {_gender('gender')} AS GENDER, strftime(d, '%d-%m-%Y') AS DOB,
       city AS CITY, email AS EMAIL, country AS COUNTRY, {_age('d')} AS AGE, {_LOAD_TS} AS LOAD_TIMESTAMP
FROM p
"""


def _pairs_sql(explicit: bool, name_expr: str = "coalesce(a.name, b.name)", extra: str = "") -> str:
    fmt_cte = "" if explicit else f""", fmt AS (
  SELECT {_fmt_of('t')} AS fmt FROM j WHERE dob IS NOT NULL ORDER BY af, al, bf, bl LIMIT 1
)"""
    parse = _parse("t", None if explicit else "fmt.fmt")
    join = "" if explicit else "LEFT JOIN fmt ON TRUE"
    return f"""
WITH a AS (
  SELECT user_id, {_nt('name')} AS name, {_nt('gender')} AS gender, {_nt('dob')} AS dob,
         source_file AS af, line_no AS al
  FROM partner_a_users
), b AS (
  SELECT user_id, {_nt('name')} AS name, {_nt('gender')} AS gender, {_nt('dob')} AS dob,
         {_nt('email')} AS email, country, source_file AS bf, row_no AS bl
  FROM partner_b_users
), j AS (
  SELECT a.user_id, {name_expr} AS name, b.email, b.country, coalesce(a.gender, b.gender) AS g,
         coalesce(a.dob, b.dob) AS dob, {_trim('coalesce(a.dob, b.dob)')} AS t, af, al, bf, bl
  FROM a JOIN b ON a.user_id IS NOT DISTINCT FROM b.user_id
){fmt_cte}
, p AS (SELECT j.*, {parse} AS d FROM j {join})
SELECT user_id AS USER_ID, name AS NAME, email AS EMAIL, {_gender('g')} AS GENDER,
       strftime(d, '%d-%m-%Y') AS DOB, {_age('d')} AS AGE, {_LOAD_TS} AS LOAD_TIMESTAMP, d, country, af, bf
FROM p
"""


def _final_sql(explicit: bool, name_expr: str = "coalesce(a.name, b.name)") -> str:
    return f"""
SELECT USER_ID, NAME, EMAIL, GENDER, DOB, AGE, LOAD_TIMESTAMP FROM ({_pairs_sql(explicit, name_expr)}) WHERE AGE > 18
"""


RAW_LAYER_SQL = _raw_sql(explicit=False)
RAW_LAYER_EXPLICIT_FORMATS_SQL = _raw_sql(explicit=True)
FINAL_LAYER_SQL = _final_sql(explicit=False)
FINAL_LAYER_EXPLICIT_FORMATS_SQL = _final_sql(explicit=True)
FINAL_LAYER_NAME_LEFT_SQL = _final_sql(explicit=False, name_expr="a.name")
