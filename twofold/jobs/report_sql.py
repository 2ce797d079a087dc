"""Reference SQL (DuckDB dialect) for the column-rule, operator and report jobs.

As in :mod:`twofold.jobs.reference_sql`, each constant restates what a job
returns as a plain query over the tables registered as views; the test suite
compares the Spark jobs with them.
"""

from __future__ import annotations

from twofold.jobs.reference_sql import (
    _LOAD_TS,
    _TOKENS,
    _age,
    _fmt_of,
    _gender,
    _nt,
    _pairs_sql,
    _parse,
    _raw_sql,
    _trim,
    FINAL_LAYER_SQL,
)

_U = "(SELECT gender, dob FROM partner_a_users UNION ALL SELECT gender, dob FROM partner_b_users)"
_DOB_ORDERED = """(SELECT 0 AS src, source_file AS f, line_no AS l, dob FROM partner_a_users
  UNION ALL SELECT 1, source_file, row_no, dob FROM partner_b_users)"""
_FMT = f"""(SELECT {_fmt_of(_trim(_nt('dob')))} FROM {_DOB_ORDERED} WHERE {_nt('dob')} IS NOT NULL
  ORDER BY src, f, l LIMIT 1)"""
_INFERRED = f"""(SELECT dob, {_parse(_trim(_nt('dob')), _FMT)} AS parsed, count(*) AS rows
  FROM {_DOB_ORDERED} GROUP BY dob)"""

STANDARDIZE_GENDER_SQL = f"SELECT gender, {_gender('gender')} AS code, count(*) AS rows FROM {_U} GROUP BY gender"
NORMALIZE_TOKEN_SQL = f"SELECT DISTINCT gender, lower({_trim('gender')}) AS token FROM {_U}"
RECODE_WITH_DEFAULT_SQL = f"""SELECT token, CASE token WHEN 'male' THEN 'M' WHEN 'm' THEN 'M' WHEN 'female' THEN 'F'
  WHEN 'f' THEN 'F' ELSE 'O' END AS code FROM (SELECT DISTINCT lower({_trim('gender')}) AS token FROM {_U})"""
PARSE_DATE_LENIENT_SQL = f"""SELECT dob, {_parse(_trim(_nt('dob')), None)} AS parsed, count(*) AS rows
  FROM {_U} GROUP BY dob"""
PARSE_DATE_INFERRED_SQL = f"SELECT dob, parsed, rows FROM {_INFERRED}"
AGE_IN_YEARS_SQL = f"SELECT DISTINCT parsed AS dob, {_age('parsed')} AS age FROM {_INFERRED} WHERE parsed IS NOT NULL"
FORMAT_DATETIME_SQL = f"""SELECT DISTINCT parsed AS dob, strftime(parsed, '%d-%m-%Y') AS text FROM {_INFERRED}
  WHERE parsed IS NOT NULL"""

_JOIN = """partner_a_users a JOIN partner_b_users b ON a.user_id IS NOT DISTINCT FROM b.user_id"""
INNER_JOIN_SUFFIXED_SQL = f"""SELECT a.user_id AS USER_ID, a.name AS NAME_SRC_CSV, a.gender AS GENDER_SRC_CSV,
  a.dob AS DOB_SRC_CSV, a.city AS CITY, b.name AS NAME_SRC_XLSX, b.gender AS GENDER_SRC_XLSX, b.dob AS DOB_SRC_XLSX,
  b.email AS EMAIL, b.country AS COUNTRY FROM {_JOIN}"""
UNION_BY_NAME_SQL = """SELECT user_id AS USER_ID, name AS NAME, gender AS GENDER, dob AS DOB, city AS CITY,
  NULL AS EMAIL, NULL AS COUNTRY FROM partner_a_users
  UNION ALL SELECT user_id, name, gender, dob, NULL, email, country FROM partner_b_users"""
COALESCE_SOURCES_SQL = f"""SELECT a.user_id AS USER_ID, coalesce({_nt('a.name')}, b.name) AS NAME,
  coalesce({_nt('a.gender')}, b.gender) AS GENDER, coalesce({_nt('a.dob')}, b.dob) AS DOB FROM {_JOIN}"""
RESOLVE_OPTIONAL_COLUMN_SQL = f"""SELECT a.user_id AS USER_ID, coalesce({_nt('a.gender')}, {_nt('b.gender')}) AS GENDER_BOTH,
  {_nt('a.gender')} AS GENDER_A_ONLY, {_nt('b.dob')} AS DOB_B_ONLY, CAST(NULL AS VARCHAR) AS MISSING FROM {_JOIN}"""
RESOLVE_REQUIRED_COLUMN_SQL = f"""SELECT a.user_id AS USER_ID, coalesce({_nt('a.name')}, b.name) AS NAME,
  b.email AS EMAIL FROM {_JOIN}"""
PREFER_SOURCE_COLUMN_SQL = f"SELECT a.user_id AS USER_ID, a.name AS NAME, a.city AS CITY, b.country AS COUNTRY FROM {_JOIN}"
FILTER_ELIGIBLE_SQL = f"SELECT USER_ID, AGE FROM ({_pairs_sql(False)}) WHERE AGE > 18"
SELECT_COLUMNS_SQL = FINAL_LAYER_SQL
AUDIT_STAMP_SQL = f"""SELECT 'RAW' AS layer, count(*) AS rows, count(DISTINCT LOAD_TIMESTAMP) AS distinct_stamps,
  max(LOAD_TIMESTAMP) AS stamp FROM ({_raw_sql(False)})
  UNION ALL SELECT 'FINAL', count(*), count(DISTINCT LOAD_TIMESTAMP), max(LOAD_TIMESTAMP) FROM ({FINAL_LAYER_SQL})"""
LAYER_ROW_COUNTS_SQL = f"""SELECT 'A' AS layer, count(*) AS rows FROM partner_a_users
  UNION ALL SELECT 'B', count(*) FROM partner_b_users
  UNION ALL SELECT 'RAW', count(*) FROM ({_raw_sql(False)})
  UNION ALL SELECT 'FINAL', count(*) FROM ({FINAL_LAYER_SQL})"""
CONFORM_TO_SCHEMA_SQL = """SELECT user_id AS USER_ID, name AS NAME, gender AS GENDER, dob AS DOB,
  CAST(NULL AS VARCHAR) AS CITY, email AS EMAIL, CAST(NULL AS VARCHAR) AS COUNTRY, age AS AGE,
  load_timestamp AS LOAD_TIMESTAMP FROM final_users_current"""


def _is_tok(c: str) -> str:
    return f"({c} IN ({_TOKENS}))"


def _validation(table: str, src: str, text_cols: tuple[str, ...]) -> str:
    tok = " + ".join(f"CAST(coalesce({_is_tok(c)}, FALSE) AS INT)" for c in text_cols)
    bad = f"({_nt('dob')} IS NOT NULL AND {_parse(_trim(_nt('dob')), None)} IS NULL)"
    return f"""SELECT '{src}' AS source, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
  count(*) FILTER (WHERE user_id IS NOT NULL AND n > 1) AS repeated_key_rows, sum({tok}) AS token_cells,
  count(*) FILTER (WHERE {bad}) AS bad_dob, count(*) FILTER (WHERE {_gender('gender')} = 'O') AS unknown_gender
  FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM {table})"""


SOURCE_VALIDATION_REPORT_SQL = (_validation("partner_a_users", "A", ("name", "gender", "dob", "city"))
                                + " UNION ALL " + _validation("partner_b_users", "B", ("name", "gender", "dob", "email", "country")))

GENDER_SPELLING_CENSUS_SQL = f"""SELECT source, {_gender('gender')} AS code, count(*) AS rows,
  count(DISTINCT gender) AS spellings, count(*) FILTER (WHERE gender IS NULL) AS null_rows
  FROM (SELECT 'A' AS source, gender FROM partner_a_users UNION ALL SELECT 'B', gender FROM partner_b_users)
  GROUP BY ALL"""

_KEYS = """(SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.n, 0) AS a_rows, coalesce(b.n, 0) AS b_rows
  FROM (SELECT user_id, count(*) AS n FROM partner_a_users GROUP BY user_id) a
  FULL OUTER JOIN (SELECT user_id, count(*) AS n FROM partner_b_users GROUP BY user_id) b
  ON a.user_id IS NOT DISTINCT FROM b.user_id)"""
KEY_OVERLAP_SUMMARY_SQL = f"""WITH k AS (SELECT *, CASE WHEN user_id IS NULL THEN 'null_key'
    WHEN a_rows > 0 AND b_rows > 0 THEN 'both' WHEN a_rows > 0 THEN 'a_only' ELSE 'b_only' END AS category FROM {_KEYS}),
  c AS (SELECT unnest(['a_only', 'b_only', 'both', 'null_key']) AS category)
SELECT c.category, count(k.user_id) AS users, coalesce(sum(k.a_rows), 0) AS a_rows, coalesce(sum(k.b_rows), 0) AS b_rows
FROM c LEFT JOIN k ON c.category = k.category GROUP BY c.category"""
UNMATCHED_USERS_SQL = f"""SELECT user_id, CASE WHEN a_rows > 0 THEN 'A' ELSE 'B' END AS source,
  greatest(a_rows, b_rows) AS rows FROM {_KEYS} WHERE user_id IS NOT NULL AND (a_rows = 0 OR b_rows = 0)"""
DUPLICATE_KEY_REPORT_SQL = """SELECT 'A' AS source, user_id, count(*) AS rows,
  count(DISTINCT (name, gender, dob, city)) AS versions FROM partner_a_users WHERE user_id IS NOT NULL
  GROUP BY user_id HAVING count(*) > 1
  UNION ALL SELECT 'B', user_id, count(*), count(DISTINCT (name, gender, dob, email, country)) FROM partner_b_users
  WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1"""
EXACT_DUPLICATE_ROWS_SQL = """SELECT user_id, name, gender, dob, city, source_file, line_no, extracted_at, received_at,
  count(*) AS copies FROM partner_a_users GROUP BY ALL"""


def _latest(table: str, src: str, line: str, extra: dict[str, str]) -> str:
    cols = ", ".join(f"{v} AS {k}" for k, v in extra.items())
    return f"""SELECT '{src}' AS source, user_id, name, gender, dob, {cols}, source_file, {line} AS line_no, extracted_at
  FROM {table} WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY extracted_at DESC, source_file DESC, {line} DESC) = 1"""


_LATEST_A = _latest("partner_a_users", "A", "line_no", {"city": "city", "email": "NULL", "country": "NULL"})
_LATEST_B = _latest("partner_b_users", "B", "row_no", {"city": "NULL", "email": "email", "country": "country"})
LATEST_RECORD_PER_USER_SQL = f"{_LATEST_A} UNION ALL {_LATEST_B}"
GOLDEN_USER_RECORD_SQL = f"""SELECT coalesce(a.user_id, b.user_id) AS user_id,
  coalesce({_nt('a.name')}, {_nt('b.name')}) AS name,
  {_gender(f"coalesce({_nt('a.gender')}, {_nt('b.gender')})")} AS gender,
  {_parse(_trim(f"coalesce({_nt('a.dob')}, {_nt('b.dob')})"), None)} AS dob,
  {_nt('a.city')} AS city, {_nt('b.email')} AS email, {_nt('b.country')} AS country,
  CASE WHEN a.user_id IS NOT NULL AND b.user_id IS NOT NULL THEN 'AB' WHEN a.user_id IS NOT NULL THEN 'A' ELSE 'B' END AS sources
FROM ({_LATEST_A}) a FULL OUTER JOIN ({_LATEST_B}) b ON a.user_id = b.user_id"""

AGE_BAND_DISTRIBUTION_SQL = f"""SELECT CASE WHEN AGE BETWEEN 19 AND 24 THEN '19-24' WHEN AGE BETWEEN 25 AND 34 THEN '25-34'
  WHEN AGE BETWEEN 35 AND 44 THEN '35-44' WHEN AGE BETWEEN 45 AND 54 THEN '45-54' WHEN AGE BETWEEN 55 AND 64 THEN '55-64'
  ELSE '65+' END AS band, GENDER AS gender, count(*) AS rows, count(DISTINCT USER_ID) AS users
  FROM ({FINAL_LAYER_SQL}) GROUP BY ALL"""


def _label(c: str, unknown: str = "UNKNOWN") -> str:
    t = f"upper({_trim(_nt(c))})"
    return f"(CASE WHEN {t} IS NULL OR {t} = '' THEN '{unknown}' ELSE {t} END)"


ELIGIBLE_BY_COUNTRY_SQL = f"""SELECT {_label('country')} AS country, count(*) AS rows, count(DISTINCT USER_ID) AS users,
  avg(AGE) AS avg_age FROM ({_pairs_sql(False)}) WHERE AGE > 18 GROUP BY ALL"""
SOURCE_FILE_LINEAGE_SQL = f"""WITH kept AS (SELECT af, bf FROM ({_pairs_sql(False)}) WHERE AGE > 18),
  files AS (SELECT 'A' AS source, source_file, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS null_key_rows
            FROM partner_a_users GROUP BY source_file
            UNION ALL SELECT 'B', source_file, count(*), count(*) FILTER (WHERE user_id IS NULL) FROM partner_b_users
            GROUP BY source_file),
  pairs AS (SELECT 'A' AS source, af AS source_file, count(*) AS n FROM kept GROUP BY af
            UNION ALL SELECT 'B', bf, count(*) FROM kept GROUP BY bf)
SELECT files.source, files.source_file, rows, null_key_rows, coalesce(n, 0) AS final_pairs
FROM files LEFT JOIN pairs ON files.source = pairs.source AND files.source_file = pairs.source_file"""
USERS_BY_CITY_SQL = f"""SELECT {_label('CITY')} AS city, count(*) AS rows, count(DISTINCT USER_ID) AS users,
  avg(AGE) AS avg_age FROM ({_raw_sql(False).replace('SELECT user_id AS USER_ID,', 'SELECT src, user_id AS USER_ID,')})
  WHERE src = 0 GROUP BY ALL"""
_EMAIL = f"lower({_trim('email')})"
EMAIL_DOMAIN_COUNTS_SQL = f"""SELECT CASE WHEN e IS NULL OR {_is_tok('e')} THEN 'missing'
  WHEN len(string_split(e, '@')) = 2 AND split_part(e, '@', 1) <> '' AND split_part(e, '@', 2) <> ''
  THEN split_part(e, '@', 2) ELSE 'invalid' END AS domain, count(*) AS rows, count(DISTINCT user_id) AS users
  FROM (SELECT {_EMAIL} AS e, user_id FROM partner_b_users) GROUP BY ALL"""
_WS_RE = r"[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
INVALID_EMAIL_REPORT_SQL = f"""SELECT source_file, row_no, user_id, email,
  CASE WHEN len(string_split(e, '@')) <> 2 THEN 'at_count'
       WHEN split_part(e, '@', 1) = '' OR regexp_matches(split_part(e, '@', 1), '{_WS_RE}') THEN 'bad_local'
       WHEN NOT regexp_full_match(split_part(e, '@', 2), '[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+') THEN 'bad_domain' END AS reason
  FROM (SELECT *, {_trim('email')} AS e FROM partner_b_users)
  WHERE e IS NOT NULL AND NOT {_is_tok('e')} AND e <> ''
  AND (len(string_split(e, '@')) <> 2 OR split_part(e, '@', 1) = '' OR regexp_matches(split_part(e, '@', 1), '{_WS_RE}')
       OR NOT regexp_full_match(split_part(e, '@', 2), '[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+'))"""

UPCOMING_ELIGIBILITY_SQL = f"""SELECT DISTINCT USER_ID, d AS dob,
  CASE WHEN month(d) = 2 AND day(d) = 29 AND NOT ((year(d) + 19) % 4 = 0 AND ((year(d) + 19) % 100 <> 0 OR (year(d) + 19) % 400 = 0))
       THEN make_date(year(d) + 19, 3, 1) ELSE make_date(year(d) + 19, month(d), day(d)) END AS eligible_on
  FROM ({_pairs_sql(False)}) WHERE AGE = 18 AND eligible_on BETWEEN DATE '2026-02-10' AND DATE '2026-03-11'"""
LATE_ROW_REPORT_SQL = """SELECT source, source_file, extracted_at, received_at,
  epoch_us(received_at - extracted_at) / 3600e6 AS delay_hours, count(*) AS rows
  FROM (SELECT 'A' AS source, source_file, extracted_at, received_at FROM partner_a_users
        UNION ALL SELECT 'B', source_file, extracted_at, received_at FROM partner_b_users)
  GROUP BY ALL HAVING epoch_us(received_at - extracted_at) / 3600e6 > 24"""
TARGET_DUPLICATE_ROWS_SQL = """SELECT user_id, name, email, gender, dob, age, load_timestamp, count(*) AS copies
  FROM final_users_current GROUP BY ALL HAVING count(*) > 1"""
LOAD_LOG_SUMMARY_SQL = """SELECT run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at,
  epoch_us(max(logged_at) - min(logged_at)) / 1e6 AS duration_seconds,
  CASE WHEN bool_or(level = 'CRITICAL') THEN 'failed' ELSE 'ok' END AS status,
  arg_min(stage, (logged_at, log_id)) FILTER (WHERE level = 'CRITICAL') AS failed_stage,
  count(DISTINCT source_path) FILTER (WHERE stage = 'extract') AS files,
  arg_max(row_count, log_id) FILTER (WHERE stage = 'raw') AS raw_rows,
  arg_max(row_count, log_id) FILTER (WHERE stage = 'final') AS final_rows,
  arg_max(row_count, log_id) FILTER (WHERE stage = 'load') AS load_rows
  FROM load_log GROUP BY run_id"""
FAILED_RUN_REPORT_SQL = """WITH r AS (SELECT run_id, min(logged_at) AS started_at, bool_or(level = 'CRITICAL') AS failed,
    arg_min((logged_at, stage, message), (logged_at, log_id)) FILTER (WHERE level = 'CRITICAL') AS c
    FROM load_log GROUP BY run_id)
SELECT f.run_id, f.c[1] AS failed_at, f.c[2] AS stage, f.c[3] AS message,
  (SELECT arg_min(o.run_id, (o.started_at, o.run_id)) FROM r o WHERE NOT o.failed AND o.started_at > f.c[1]) AS next_ok_run
FROM r f WHERE f.failed"""
FILES_PENDING_LOAD_SQL = """WITH ok AS (SELECT run_id FROM load_log GROUP BY run_id HAVING NOT bool_or(level = 'CRITICAL')),
  loaded AS (SELECT DISTINCT source_path AS path FROM load_log WHERE stage = 'extract' AND run_id IN (SELECT run_id FROM ok)),
  files AS (SELECT path, 'csv' AS kind, max(modification_time) AS modification_time FROM csv_lines GROUP BY path
            UNION ALL SELECT path, 'workbook', modification_time FROM workbooks)
SELECT * FROM files WHERE path NOT IN (SELECT path FROM loaded WHERE path IS NOT NULL)"""
TARGET_CHANGE_SUMMARY_SQL = f"""WITH n AS (SELECT DISTINCT USER_ID AS u, NAME, EMAIL, GENDER, DOB FROM ({FINAL_LAYER_SQL})),
  c AS (SELECT DISTINCT user_id AS u, name AS NAME, email AS EMAIL, gender AS GENDER, dob AS DOB FROM final_users_current),
  t AS (SELECT u, NAME, EMAIL, GENDER, DOB, max(isn) AS isn, max(isc) AS isc FROM
        (SELECT *, 1 AS isn, 0 AS isc FROM n UNION ALL SELECT *, 0, 1 FROM c) GROUP BY ALL),
  per AS (SELECT u, sum(isn) AS nn, sum(isc) AS nc, sum(CASE WHEN isn + isc = 1 THEN 1 ELSE 0 END) AS one FROM t GROUP BY ALL),
  k AS (SELECT CASE WHEN nc = 0 THEN 'inserted' WHEN nn = 0 THEN 'deleted' WHEN one = 0 THEN 'unchanged' ELSE 'changed' END AS change FROM per),
  kinds AS (SELECT unnest(['inserted', 'deleted', 'changed', 'unchanged']) AS change)
SELECT kinds.change, count(k.change) AS users FROM kinds LEFT JOIN k ON kinds.change = k.change GROUP BY kinds.change"""

FINAL_UPSERT_MERGE_SQL = f"""WITH n AS ({FINAL_LAYER_SQL})
SELECT * FROM n UNION ALL
SELECT user_id, name, email, gender, dob, age, load_timestamp FROM final_users_current c
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.USER_ID IS NOT DISTINCT FROM c.user_id)"""
_SAME_TUPLE = " AND ".join(f"x.{c} IS NOT DISTINCT FROM y.{c}" for c in ("USER_ID", "NAME", "EMAIL", "GENDER", "DOB"))
FINAL_HISTORY_SCD2_SQL = f"""WITH n AS (SELECT DISTINCT USER_ID, NAME, EMAIL, GENDER, DOB FROM ({FINAL_LAYER_SQL})),
  o AS (SELECT user_id AS USER_ID, name AS NAME, email AS EMAIL, gender AS GENDER, dob AS DOB,
               min(load_timestamp) AS first_loaded FROM final_users_current GROUP BY ALL),
  v AS (SELECT y.*, EXISTS (SELECT 1 FROM n x WHERE {_SAME_TUPLE}) AS confirmed,
               EXISTS (SELECT 1 FROM n x WHERE x.USER_ID IS NOT DISTINCT FROM y.USER_ID) AS in_new FROM o y)
SELECT USER_ID, NAME, EMAIL, GENDER, DOB, first_loaded AS valid_from,
  CASE WHEN in_new AND NOT confirmed THEN {_LOAD_TS} END AS valid_to, NOT (in_new AND NOT confirmed) AS is_current
FROM v
UNION ALL
SELECT USER_ID, NAME, EMAIL, GENDER, DOB, {_LOAD_TS}, CAST(NULL AS TIMESTAMP), TRUE FROM n y
WHERE NOT EXISTS (SELECT 1 FROM o x WHERE {_SAME_TUPLE})"""
DAILY_INTAKE_COUNTS_SQL = """SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, source, count(*) AS rows,
  count(DISTINCT source_file) AS files,
  count(*) FILTER (WHERE epoch_us(received_at - extracted_at) > 24 * 3600e6) AS late_rows
  FROM (SELECT 'A' AS source, source_file, extracted_at, received_at FROM partner_a_users
        UNION ALL SELECT 'B', source_file, extracted_at, received_at FROM partner_b_users) GROUP BY ALL"""
TARGET_AGE_CHECK_SQL = """SELECT user_id, dob, age, load_timestamp, expected_age FROM (
  SELECT *, CAST(floor((CAST(strftime(CAST(load_timestamp AS DATE), '%Y%m%d') AS INT)
                        - CAST(strftime(d, '%Y%m%d') AS INT)) / 10000.0) AS BIGINT) AS expected_age
  FROM (SELECT *, CASE WHEN regexp_full_match(dob, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                       THEN try_strptime(dob, '%d-%m-%Y')::DATE END AS d FROM final_users_current))
  WHERE age IS DISTINCT FROM expected_age"""
TARGET_CHANGED_USERS_SQL = f"""WITH n AS (SELECT DISTINCT USER_ID AS u, NAME, EMAIL, GENDER, DOB FROM ({FINAL_LAYER_SQL})),
  c AS (SELECT DISTINCT user_id AS u, name AS NAME, email AS EMAIL, gender AS GENDER, dob AS DOB FROM final_users_current),
  t AS (SELECT u, NAME, EMAIL, GENDER, DOB, max(isn) AS isn, max(isc) AS isc FROM
        (SELECT *, 1 AS isn, 0 AS isc FROM n UNION ALL SELECT *, 0, 1 FROM c) GROUP BY ALL),
  per AS (SELECT u, sum(isn) AS nn, sum(isc) AS nc, sum(CASE WHEN isn + isc = 1 THEN 1 ELSE 0 END) AS one
          FROM t GROUP BY ALL)
SELECT u AS user_id, CASE WHEN nc = 0 THEN 'inserted' WHEN nn = 0 THEN 'deleted' ELSE 'changed' END AS change,
  nn AS new_versions, nc AS current_versions
FROM per WHERE NOT (nc > 0 AND nn > 0 AND one = 0)"""
FINAL_PAIRS_PER_USER_SQL = f"""SELECT USER_ID AS user_id, count(*) AS pairs, count(DISTINCT NAME) AS names,
  count(DISTINCT EMAIL) AS emails FROM ({FINAL_LAYER_SQL}) GROUP BY USER_ID"""
FINAL_EXCLUSION_REASONS_SQL = f"""WITH fmt AS (
  SELECT {_fmt_of(_trim('coalesce(a.dob, b.dob)'))} AS fmt
  FROM (SELECT user_id, {_nt('dob')} AS dob, source_file AS f, line_no AS l FROM partner_a_users) a
  JOIN (SELECT user_id, {_nt('dob')} AS dob, source_file AS f, row_no AS l FROM partner_b_users) b
    ON a.user_id IS NOT DISTINCT FROM b.user_id
  WHERE coalesce(a.dob, b.dob) IS NOT NULL ORDER BY a.f, a.l, b.f, b.l LIMIT 1
), a AS (SELECT 1 AS a, user_id, {_nt('dob')} AS dob, {_age(_parse(_trim(_nt('dob')), 'fmt.fmt'))} AS age
         FROM partner_a_users LEFT JOIN fmt ON TRUE)
, b AS (SELECT 1 AS b, user_id, {_nt('dob')} AS dob, {_age(_parse(_trim(_nt('dob')), 'fmt.fmt'))} AS age
        FROM partner_b_users LEFT JOIN fmt ON TRUE)
, p AS (SELECT coalesce(a.user_id, b.user_id) AS user_id, a, b, coalesce(a.dob, b.dob) AS dob,
               CASE WHEN a.dob IS NULL THEN b.age ELSE a.age END AS age,
               a.dob IS NOT NULL AND a.age IS NULL AND b.age > 18 AS lost
        FROM a FULL JOIN b ON a.user_id IS NOT DISTINCT FROM b.user_id)
SELECT user_id, CASE WHEN count(*) FILTER (WHERE a = 1 AND b = 1 AND age > 18) > 0 THEN 'final'
    WHEN count(b) = 0 THEN 'a_only' WHEN count(a) = 0 THEN 'b_only'
    WHEN count(age) > 0 THEN 'under_age' WHEN count(dob) > 0 THEN 'bad_dob' ELSE 'no_dob' END AS outcome,
  count(*) FILTER (WHERE a = 1 AND b = 1) AS pairs,
  count(*) FILTER (WHERE a = 1 AND b = 1 AND age > 18) AS kept, count(*) FILTER (WHERE lost) AS lost_to_a
FROM p GROUP BY user_id"""
ELIGIBLE_USERS_BY_MONTH_END_SQL = f"""WITH a AS (
  SELECT DISTINCT user_id, CAST(received_at AS DATE) AS day, {_nt('dob')} AS dob FROM partner_a_users
), b AS (SELECT DISTINCT user_id, CAST(received_at AS DATE) AS day, {_nt('dob')} AS dob FROM partner_b_users)
, p AS (SELECT DISTINCT a.user_id, greatest(a.day, b.day) AS known, {_parse(_trim('coalesce(a.dob, b.dob)'), None)} AS d
        FROM a JOIN b USING (user_id) WHERE a.day IS NOT NULL AND b.day IS NOT NULL)
, s AS (SELECT min(day) AS lo, max(day) AS hi FROM (SELECT day FROM a UNION ALL SELECT day FROM b))
, m AS (SELECT last_day(CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM s)
SELECT month_end, count(DISTINCT user_id) AS matched_users, count(DISTINCT user_id) FILTER (
    WHERE floor((year(month_end) * 10000 + month(month_end) * 100 + day(month_end)
                 - year(d) * 10000 - month(d) * 100 - day(d)) / 10000.0) > 18) AS eligible_users
FROM m LEFT JOIN p ON p.known <= month_end GROUP BY month_end"""
