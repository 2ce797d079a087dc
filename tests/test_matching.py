"""Matches by person, as known earlier and over time, against plain Python over the test tables."""

from __future__ import annotations

import os
import random
import re
import unicodedata
from collections import defaultdict
from datetime import date

import pytest

from tests.helpers import duck
from twofold.functions.text import MISSING_TOKENS
from twofold.jobs import reports
from twofold.plans.near_names import near_name_matches, near_names


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def table(folder, name, columns):
    return duck(folder).execute(f"SELECT {columns} FROM read_parquet('{folder}/{name}.parquet')").fetchall()


def key(name):
    if name is None or name.strip() in MISSING_TOKENS:
        return None
    return " ".join(unicodedata.normalize("NFC", name).casefold().split()) or None


def born(text):
    text = (text or "").strip()
    m = re.fullmatch(r"([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})", text)
    try:
        found = date(int(m[1]), int(m[3]), int(m[4])) if m else None
    except ValueError:
        return None
    return found if found and 1677 <= found.year <= 2262 else None


def person(name, dob):
    words = key(name) and tuple(sorted(key(name.replace(",", " ")).split() if key(name.replace(",", " ")) else ()))
    return (words, born(dob)) if words and born(dob) else None


def test_lost_users_match_brute_force(spark, folder):
    a = table(folder, "partner_a_users", "source_file, line_no, user_id, name, dob")
    b = table(folder, "partner_b_users", "user_id, name, dob")
    counts = defaultdict(int)
    for r in a:
        counts[r[2]] += 1
    shared = {i for i, n in counts.items() if i is not None and 100 * n >= len(a)}
    ids, users = {r[0] for r in b}, defaultdict(set)
    for i, name, dob in b:
        if i is not None and i not in shared and person(name, dob):
            users[person(name, dob)].add(i)
    want = {}
    for file, line, i, name, dob in a:
        if i is None or i in shared or i not in ids:
            found = users.get(person(name, dob), set())
            want[file, line] = (i, len(found), min(found) if len(found) == 1 else None)
    got = reports.recover_lost_users(spark, folder).collect()
    assert {(r.source_file, r.line_no): (r.user_id, r.candidates, r.match_id) for r in got} == want and len(got) == len(want)
    assert any(n for _, n, _ in want.values())


def test_records_known_at_a_time_match_brute_force(spark, folder):
    records = defaultdict(list)
    for i, received, *record in table(folder, "partner_b_users", "user_id, received_at, extracted_at, source_file, row_no"):
        records[i].append((received, record))
    want = {}
    for file, line, i, at in table(folder, "partner_a_users", "source_file, line_no, user_id, extracted_at"):
        every = records[i] if i is not None else []
        best = max((r for received, r in every if received <= at), default=None)
        want[file, line] = (i, *(best[1:] if best else (None, None)), "known" if best else "later" if every else "never")
    got = reports.match_as_known(spark, folder).collect()
    assert {(r.source_file, r.line_no): tuple(r[2:]) for r in got} == want and len(got) == len(want)
    assert {x[3] for x in want.values()} >= {"known", "never"}


def test_attribute_history_matches_brute_force(spark, folder):
    moments = {}
    for name, source, update, line in (("partner_a_users", "'A'", 0, "line_no"), ("partner_b_users", "'B'", 0, "row_no"), ("partner_updates", "source", 1, "line_no")):
        for s, i, at, file, line_no, *state in table(folder, name, f"{source}, user_id, extracted_at, source_file, {line}, name, gender, dob"):
            if i is not None:
                moments[s, i, at] = max(moments.get((s, i, at), ((-1,), None)), ((update, file, line_no), state), key=lambda x: x[0])
    codes = {"male": "M", "m": "M", "female": "F", "f": "F"}
    want, last = [], None
    for (s, i, at), (_, (name, gender, dob)) in sorted(moments.items()):
        state = (key(name), codes.get((gender or "").strip().lower(), "O"), born(dob))
        if last and last[:2] == (s, i):
            if last[2] == state:
                continue
            want[-1][3] = at
        want.append([s, i, at, None, *state])
        last = (s, i, state)
    got = reports.user_attribute_history(spark, folder).collect()
    instant = lambda x: x and x.timestamp()
    assert sorted(map(str, ((*r[:2], instant(r[2]), instant(r[3]), *r[4:]) for r in got))) == sorted(map(str, ((*r[:2], instant(r[2]), instant(r[3]), *r[4:]) for r in want)))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near(a, b):
    """Edits between two names that are near, else nothing."""
    if abs(len(a) - len(b)) > 2 or len(set(a) ^ set(b)) > 4:
        return None
    found = edits(a, b)
    return found if found <= min(2, min(len(a), len(b)) // 6) else None


def test_near_names_match_brute_force(spark):
    rng = random.Random(5)
    names = {"".join(rng.choices("abé", k=rng.choice((1, 4, 5, 6, 7, 11, 12, 13, 14, 40)))) for _ in range(300)}
    for name in sorted(names):  # and made-up slips of the pen
        for _ in range(2):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(("", "a", "xé")) + name[at + rng.randrange(3):]
            names.add(name or "b")
    left, right = sorted(names)[::2], sorted(names)[1::2] + sorted(names)[:50]
    frames = [spark.createDataFrame([(x,) for x in side], "name string") for side in (left, right)]
    want = {(a, b, near(a, b)) for a in left for b in right if near(a, b) is not None}
    got = [tuple(r) for r in near_names(*frames).collect()]
    assert set(got) == want and len(got) == len(want) and {0, 1, 2} == {x[2] for x in want}


def test_near_name_matches_match_brute_force(spark, folder):
    sides = [table(folder, name, "user_id, name, dob") for name in ("partner_a_users", "partner_b_users")]
    ids = [{r[0] for r in side} for side in sides]
    people = []
    for side, other in zip(sides, reversed(ids)):
        by_name = defaultdict(set)
        for i, name, dob in side:
            words = key(name) and key(name.strip().replace(",", " "))
            if i is not None and i not in other and words:
                by_name[" ".join(sorted(words.split()))].add((i, born(dob)))
        people.append(by_name)
    want = {}
    for a, left in people[0].items():
        for b, right in people[1].items():
            if (n := near(a, b)) is not None:
                for i, x in left:
                    for j, y in right:
                        if x == y or x is None or y is None:
                            fewest, same = want.get((i, j), (n, False))
                            want[i, j] = min(fewest, n), same or (x == y and x is not None)
    got = reports.near_name_matches(spark, folder).collect()
    assert {(r.a_user_id, r.b_user_id): (r.edits, r.same_dob) for r in got} == want and len(got) == len(want)


def test_only_ids_with_several_names_or_dates_are_brought_together(spark):
    # Made-up people; 2 and 12 have two rows each.
    a = [(1, "Anna Bergman", None), (2, "Anna Bergman", "1990-01-02"), (2, "Anna Bergmann", None)]
    b = [(11, "Bergmann, Anna", "1990-01-02"), (12, "Anna Bergman", "1990-01-02"), (12, "Anna Bergmann", "1991-01-02")]
    found = near_name_matches(*(spark.createDataFrame(x, "USER_ID bigint, NAME string, DOB string") for x in (a, b)))
    assert sorted(map(tuple, found.collect())) == [(1, 11, 1, False), (1, 12, 0, False), (2, 11, 0, True), (2, 12, 0, True)]
    direct, repeated = (found._jdf.queryExecution().optimizedPlan().children().apply(i).toString() for i in (0, 1))
    assert "Aggregate [a_user_id" not in direct and "Aggregate [a_user_id" in repeated
