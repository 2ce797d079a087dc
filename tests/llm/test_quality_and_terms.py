"""Line cleaning, fill-in-the-middle cuts and source wording against plain Python, on made-up texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from twofold.llm import source_terms
from twofold.llm.fill_in_middle import fill_in_middle, original_text
from twofold.llm.line_quality import LineRules, clean_lines
from twofold.llm.source_terms import source_divergence

ODD = [None, "", " ", "\n\n", "a\x85b\xa0c\x1fd", "é日𝄞" * 400, "<P>", "x<S", "<", "P> <", "a<M>b", "same words here\nsame words here\n" * 9, "A" * 70_000]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def random_texts(seed, count, most, letters="abcdeéß日 .,#|<>PSM\n\t"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(1, most))) for _ in range(count)]


def test_text_measures_match_brute_force(documents):
    texts = ODD + random_texts(1, 300, 400, "ab \n#")

    def expected(text):
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
        lines = text.split("\n")
        again = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return len(words), sum(map(len, words)), symbols, again, len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words)

    got = {r.doc_id: r[1:6] + (r.base_failed,) for r in clean_lines(documents(enumerate(texts))).collect()}
    assert got == {i: expected(t or "") for i, t in enumerate(texts)}


@pytest.mark.parametrize("line, rule", [
    ("Home | News | Sport | Weather | About us", "navigation"),
    ("Startseite › Themen › Wetter", "navigation"),
    ("Read more »", "navigation"),
    ("WIN!!! NOW!!! $$$ FREE!!! *** CALL!!!", "punctuation"),
    ("This&&& is%%% not### quite*** a&&& sentence.$$$", "punctuation"),
    ("We use cookies to improve this site.", "boilerplate"),
    ("© 2024 Example Ltd. All rights reserved.", "boilerplate"),
    ("word word word word other other other other", "boilerplate"),
    ("The weather was mild, and the harbour lay still.", None),
    ("“Well,” she said, “that isn't my well-known uncle (or is it?).”", None),
    ("Either/or questions - and there are many - need care | more than speed.", None),
    ("A heading without a full stop", None),
    ("Home is where the heart is.", None),
    ("   ", None),
])
def test_line_rules(line, rule):
    assert LineRules().failed(line.encode()) == rule


def test_documents_that_lose_much_are_rejected(documents):
    prose = "\n".join(f"In the {n} year of the survey, the ships of {n} harbours came back late." for n in "first second third fourth fifth".split())
    menu = "Home | News | Sport | Weather"
    texts = [prose, f"{menu}\n{prose}\nAll rights reserved.", "\n".join([prose.split("\n")[0], *(f"{menu} | {i}" for i in range(9))]), "too short", None]
    got = {r.doc_id: r for r in clean_lines(documents(enumerate(texts))).collect()}
    assert {i: r.kept for i, r in got.items()} == {0: True, 1: True, 2: False, 3: False, 4: False}
    assert got[1].cleaned == prose and (got[1].navigation_words, got[1].boilerplate_words) == (7, 3)


def cut_by_hand(doc_id, text, seed=1):
    """Form, prefix and middle lengths and output of one text."""
    h = [int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("block", [5, 1 << 20])
def test_cut_texts_match_plain_python_and_come_back(documents, monkeypatch, block):
    monkeypatch.setattr("twofold.llm.fill_in_middle.BLOCK", block)
    texts = [*(ODD if block > 5 else ODD[:5]), *random_texts(4, 400 if block > 5 else 60, 60)]
    cut = fill_in_middle(documents(enumerate(texts)).coalesce(2)).withColumn("back", original_text("output", "form"))
    got = {r.doc_id: r for r in cut.collect()}
    assert {i: (r.form, r.prefix_chars, r.middle_chars, r.output) for i, r in got.items()} == {i: cut_by_hand(i, t or "") for i, t in enumerate(texts)}
    assert {i: (r.back, r.n) for i, r in got.items()} == {i: (t or "", len(t or "")) for i, t in enumerate(texts)}
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}


def test_other_marks(documents):
    marks = ("<|prefix|>", "<|suffix|>", "<|mid|>")
    texts = ["ab<|pre" * 9, "<|mid|>", "x" * 50]
    cut = fill_in_middle(documents(enumerate(texts)), plain_percent=0, marks=marks)
    got = sorted(cut.select("doc_id", "form", original_text("output", "form", marks)).collect())
    assert [r[2] for r in got] == texts and [r[1] == "plain" for r in got] == [False, True, False]
    for bad in (("<P>", "<S>"), ("<P>", "<P>", "<M>"), ("<P>", "<P>x", "<M>"), ("aa", "ab", "ac"), ("P", "S", "M")):
        with pytest.raises(ValueError):
            fill_in_middle(documents([(1, "a")]), marks=bad)


def compared_by_hand(rows, min_docs, top):
    """All rows of the comparison, by plain loops over (lang, source, text)."""
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in ([x or "" for x in row] for row in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
    out = set()
    for lang in {x for x, _ in groups}:
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        own = sorted(s for x, s in groups if x == lang)
        whole = sum((counts[lang, s] for s in own), Counter())

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: shares(counts[lang, s]) for s in own}, shares(whole)
        for s in own:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o) for o in own if o != s]
            best = [(-apart(p[s][t], q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(best)[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("tile, bucket", [(128, 4_096), (3, 7)])
def test_source_wording_matches_brute_force(spark, monkeypatch, tile, bucket):
    monkeypatch.setattr(source_terms, "TILE", tile)
    monkeypatch.setattr(source_terms, "TERMS", bucket)
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdé日", k=rng.randint(1, 4))) for _ in range(90)] + ["Don't", "x.y", "X-ray,x", "7", "İ", "a\xa0b"]
    rows = [
        (rng.choice(["en", "en", "de", None, "lone"]), rng.choice("stuvwxyz"), " ".join(w + rng.choice(["", ".", "!"]) for w in rng.choices(words, k=rng.randint(0, 40))))
        for _ in range(400)
    ]
    rows = [(a, "only" if a == "lone" else b, c) for a, b, c in rows] + [("en", None, None), ("en", "silent", "1 2 3"), ("fr", "a", "rare"), ("fr", "b", "words")] + [("en", "s", "copy copy")] * 20
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], "lang string, source string, text string, n long, term string").repartition(5)
    got = source_divergence(docs, min_docs=3, top=4).collect()
    want = compared_by_hand(rows, 3, 4)
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_empty_tables(documents):
    docs = documents([(1, "a")]).limit(0)
    assert clean_lines(docs).isEmpty() and fill_in_middle(docs).select(F.col("output")).isEmpty() and source_divergence(docs).isEmpty()
