"""Main text, languages, toxicity and nearest neighbours: held-out accuracy and brute force on made-up rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from twofold.llm.language_id import identify_languages, language_profiles, page_evidence
from twofold.llm.main_text import block_features, default_model, extract_main_text, main_text, page_blocks
from twofold.llm.neighbours import nearest_neighbours
from twofold.llm.page_layouts import Layout
from twofold.llm.toxicity import score_toxicity


def test_main_text_of_unseen_layouts():
    right = total = 0
    for seed in range(10_000, 10_200):
        blocks = page_blocks(Layout(seed).page())
        found = default_model().decode([block_features(*b) for b in blocks])
        right += sum(f == b.main for f, (_, b) in zip(found, blocks))
        total += len(blocks)
    assert right / total > 0.98


def test_main_text_of_odd_pages(spark):
    body = "<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One\n <b>t</b>wo&nbsp;three.<br>Four <script>x('</p>')</script><p>Five si"
    pages = [(1, "u", body), (2, None, None), (3, "u", ""), (4, "u", "<<>&#xZ;<div"), (None, "u", "<article><p>Some text here.</p></article>")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert (got[1], got[2], got[3], got[None]) == ("A & B One two three. Four Five si", "", "", "Some text here.")
    assert main_text("<article>" + "<div>" * 3_000 + "deep", default_model()) is not None


def test_a_head_may_lack_its_end_tag():
    head = "<html><head><meta charset=utf-8><title>Not text</title><noscript><img src=x></noscript><style>p {}</style>"
    article = "<article><h1>A title</h1><p>One two three. Four five six.</p></article>"
    for begin in ("</head><body>", "<body>", "", "<noscript><body>"):
        assert main_text(head + begin + article, default_model()) == "A title One two three. Four five six."
    assert [text for text, _ in page_blocks(head + "Bare text<p>More")] == ["Bare text", "More"]


def test_languages_follow_text_then_evidence(spark):
    rng = random.Random(4)
    words = {"aa": "kato mika tomi kala", "bb": "zhru brzh uzhb rrub"}  # made-up languages
    text = lambda lang, n: " ".join(rng.choices(words[lang].split(), k=n))
    rows = [(i, text("aa" if i % 3 else "bb", 30), "aa" if i % 3 else "bb") for i in range(90)]
    rows += [(100, None, None), (101, "", "aa"), (102, "12 ??", "aa"), (103, "qx", "bb"), (104, "жжж ффф ццц " * 20, None), (105, "kato uzhb", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    evidence = spark.createDataFrame([(105, "bb-XX", "h.bb"), (1, "bb", None), (2, None, None)], "doc_id long, declared string, host string")
    got = {r.doc_id: r for r in identify_languages(docs, evidence, language_profiles(docs)).collect()}
    assert len(got) == len(rows)
    assert all(got[i].language == lang for i, _, lang in rows[:90])
    assert {got[i].language for i in (100, 101, 102, 104)} == {"und"}
    assert all(0 < r.probability <= 1 for r in got.values())


def test_a_single_letter_is_decided_by_the_other_evidence(spark):
    words = {"aa": "kato mika tomi kala", "bb": "zhru brzh uzhb rrub"}  # made-up languages
    rows = [(i, words[lang], lang, lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    rows += [(100, "A.", None, "aa"), (101, "B", None, "bb"), (102, "1.", None, "aa"), (103, None, None, "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, declared string")
    evidence = docs.select("doc_id", "declared", F.concat(F.lit("host."), "declared").alias("host"))
    got = {r.doc_id: (r.language, r.text_language) for r in identify_languages(docs, evidence, language_profiles(docs)).collect()}
    assert [got[i] for i in range(100, 104)] == [("aa", "und"), ("bb", "und"), ("und", "und"), ("und", "und")]


def test_rows_that_share_an_id_have_one_language_row_each(spark):
    docs = spark.createDataFrame([(1, "kato mika", "aa", "b.aa")] * 4 + [(2, "zhru brzh", "bb", "a.bb"), (None, "kato", "aa", "c.aa")], "doc_id long, text string, lang string, source string")
    pages = spark.createDataFrame([(7, "https://x.aa/1", "<html lang=aa>")], "page_id long, url string, html string")
    got = identify_languages(docs, page_evidence(docs, pages), language_profiles(docs)).collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 1, 1, 1, 1, 2]


def test_toxicity_is_learned_from_other_texts(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    texts, labels = [], []
    for i in range(600):  # "grobnix" is a made-up insult
        toxic = i % 4 == 0
        texts.append((i, " ".join([word() for _ in range(30)] + ["you", "grobnix" if i % 8 else "idiot"] * toxic)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(texts + [(900, None), (901, ""), (902, "!!!")], "doc_id long, text string")
    known = spark.createDataFrame([x for x in labels if x[0] % 5] + [(901, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, known).collect()}
    held_out = [(got[i].predicted, y) for i, y in labels if i % 5 == 0]
    assert sum(p == y for p, y in held_out) / len(held_out) > 0.95
    assert len(got) == 603 and all(0 <= r.score <= 1 for r in got.values()) and got[900].predicted == 0
    assert {r.score for r in score_toxicity(docs, known.where("toxic = 1")).collect()} == {1.0}
    assert {r.score for r in score_toxicity(docs, known.limit(0)).collect()} == {0.0}


def test_nearest_neighbours_reach_the_stated_recall(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((1_500, 24))
    vectors[200:700] = vectors[5]  # a large group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5_000, None), (5_010, []), (5_020, [0.0] * 24), (5_030, [float("nan")] * 24), (5_040, [None] * 24), (None, [1.0] * 24), (5_050, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=5, shard_rows=400, block_rows=60).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for i in range(0, 1_500, 10):
        scores = np.round(unit @ unit[i], 12)
        scores[i] = -2
        hits += len(set(np.lexsort((np.arange(1_500), -scores))[:5]) & set(got[i]))
    assert set(got) == set(range(0, 1_500, 10)) and hits / 750 > 0.99
    assert got[200] == [5, 201, 202, 203, 204]
