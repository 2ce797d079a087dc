"""Identity, sketch, sample and model jobs against brute-force versions and stated bounds."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from tests.helpers import duck
from twofold.functions.text import MISSING_TOKENS
from twofold.jobs import reports

TOKENS = set(MISSING_TOKENS)


def _name_key(v):
    if v is None or v in TOKENS:
        return None
    k = " ".join(unicodedata.normalize("NFC", v).casefold().split())
    return k or None


def _email_key(v):
    if v is None or v in TOKENS:
        return None
    k = v.strip().lower()
    return k or None


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def b_rows(folder):
    return duck(folder).execute("SELECT user_id, name, email FROM partner_b_users").fetchall()


def test_probable_same_person(spark, folder, b_rows):
    groups = defaultdict(set)
    for uid, name, email in b_rows:
        ek, nk = _email_key(email), _name_key(name)
        if uid is not None and ek and nk:
            groups[(ek, nk)].add(uid)
    want = {(x, y, ek) for (ek, _), ids in groups.items() for x in ids for y in ids if x < y}
    got = {(r[0], r[1], r[2]) for r in reports.probable_same_person(spark, folder).collect()}
    assert got == want


def test_shared_email_households(spark, folder, b_rows):
    people, ids, rows = defaultdict(set), defaultdict(set), Counter()
    for uid, name, email in b_rows:
        ek, nk = _email_key(email), _name_key(name)
        if ek and nk:
            people[ek].add(nk)
            ids[ek].add(uid)
            rows[ek] += 1
    want = {ek: (len(p), len({i for i in ids[ek] if i is not None}), rows[ek]) for ek, p in people.items() if len(p) > 1}
    got = {r["email_key"]: (r["people"], r["ids"], r["rows"]) for r in reports.shared_email_households(spark, folder).collect()}
    assert got == want


def test_identity_clusters(spark, folder, b_rows):
    con = duck(folder)
    nodes = {r[0] for r in con.execute("SELECT user_id FROM partner_a_users UNION SELECT user_id FROM partner_b_users")
             .fetchall() if r[0] is not None}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_email = defaultdict(list)
    for uid, _, email in b_rows:
        ek = _email_key(email)
        if uid is not None and ek:
            by_email[ek].append(uid)
    for ids in by_email.values():
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = {n: (min(m), len(m)) for m in members.values() for n in m}
    got = {r["user_id"]: (r["cluster_id"], r["cluster_size"]) for r in reports.identity_clusters(spark, folder).collect()}
    assert got == want


def test_walk_in_account_profile(spark, folder):
    rows = duck(folder).execute("SELECT user_id, name, dob FROM partner_a_users").fetchall()
    per = Counter(r[0] for r in rows)
    total = len(rows)
    people = defaultdict(set)
    for uid, name, dob in rows:
        nk = _name_key(name)
        if nk and dob is not None and dob not in TOKENS:
            people[uid].add((nk, dob.strip()))
    want = {u: (n, n / total, len(people[u])) for u, n in per.items() if u is not None and n >= 0.01 * total}
    got = {r["user_id"]: (r["rows"], r["share"], r["people"]) for r in reports.walk_in_account_profile(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-12 and got[k][2] == want[k][2]


def test_conflicting_attributes(spark, folder):
    con = duck(folder)
    from tests.helpers import rows_of_spark
    from twofold.jobs.report_sql import _gender, _nt, _parse, _trim

    def q(t):
        return (f"SELECT user_id, {_gender('gender')}, {_parse(_trim(_nt('dob')), None)}, name FROM {t} "
                "WHERE user_id IS NOT NULL")
    a = defaultdict(list)
    for uid, g, d, n in con.execute(q("partner_a_users")).fetchall():
        a[uid].append((g, d, _name_key(n)))
    want = {}
    for uid, g, d, n in con.execute(q("partner_b_users")).fetchall():
        for ga, da, na in a.get(uid, []):
            nb = _name_key(n)
            rec = want.setdefault(uid, [0, 0, 0, 0])
            rec[0] += 1
            rec[1] += ga in ("M", "F") and g in ("M", "F") and ga != g
            rec[2] += da is not None and d is not None and da != d
            rec[3] += na is not None and nb is not None and na != nb
    want = {k: tuple(v) for k, v in want.items() if sum(v[1:]) > 0}
    got = rows_of_spark(reports.conflicting_attributes(spark, folder))
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_approx_distinct_users_by_country(spark, folder):
    exact = {r[0]: r[1] for r in duck(folder).execute(
        "SELECT CASE WHEN c IS NULL OR c = '' OR c IN ('NA','N/A','NULL','null','None','nan','NaN','n/a','#N/A') "
        "THEN 'UNKNOWN' ELSE c END, count(DISTINCT user_id) FROM (SELECT upper(trim(country)) AS c, user_id "
        "FROM partner_b_users) GROUP BY 1").fetchall()}
    got = {r["country"]: r["approx_users"] for r in reports.approx_distinct_users_by_country(spark, folder).collect()}
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * max(v, 1)


def test_approx_source_overlap(spark, folder):
    exact = {r["category"]: r["users"] for r in reports.key_overlap_summary(spark, folder).collect()}
    exact["union"] = exact["a_only"] + exact["b_only"] + exact["both"]
    got = {r["category"]: r["estimate"] for r in reports.approx_source_overlap(spark, folder).collect()}
    for k in ("a_only", "b_only", "both", "union"):
        assert abs(got[k] - exact[k]) <= 0.05 * exact[k], k


def test_approx_age_quantiles(spark, folder):
    from twofold.jobs import layers as layer_jobs
    ages = defaultdict(list)
    for r in layer_jobs.final_layer(spark, folder).select("GENDER", "AGE").collect():
        ages[r[0]].append(r[1])
    for r in reports.approx_age_quantiles(spark, folder).collect():
        vals = sorted(ages[r["gender"]])
        n = len(vals)
        assert r["rows"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = r[col]
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_sample_users_for_review(spark, folder):
    from twofold.jobs import layers as layer_jobs
    members = defaultdict(set)
    for r in layer_jobs.final_layer(spark, folder).select("GENDER", "USER_ID").collect():
        if r[1] is not None:
            members[r[0]].add(r[1])
    first = [tuple(r) for r in reports.sample_users_for_review(spark, folder).collect()]
    second = [tuple(r) for r in reports.sample_users_for_review(spark, folder).collect()]
    assert sorted(first) == sorted(second)
    per = Counter(g for g, _ in first)
    for g, ids in members.items():
        assert per[g] == min(100, len(ids))
    assert all(u in members[g] for g, u in first)
    assert len(set(first)) == len(first)


def test_gender_from_name_model(spark, folder):
    out = reports.gender_from_name_model(spark, folder).collect()
    held = [r for r in out if r["label"] is not None and not r["in_training"]]
    assert held, "no held-out names"
    accuracy = sum(r["predicted"] == r["label"] for r in held) / len(held)
    assert accuracy >= 0.9, accuracy
    assert all(r["predicted"] in ("M", "F") and 0.5 <= r["confidence"] <= 1.0 for r in out)
    assert len({r["name_key"] for r in out}) == len(out)
