"""Near-duplicates, repeated lines, repeated bytes and benchmark leaks against brute force on made-up texts."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from twofold.llm import repeated_bytes
from twofold.llm.components import connected_components
from twofold.llm.decontamination import greedy_tiles, leaked_items
from twofold.llm.line_dedup import apply_bitmaps, repeated_line_bitmaps
from twofold.llm.repeated_bytes import remove_spans, repeated_spans
from twofold.llm.simhash import near_duplicates
from twofold.llm.suffix_array import common_prefixes, suffix_array

BLANKS = " \t\n\x0b\x0c\r"


def made_up_texts():
    """Copies, near copies, shared passages and lines, repeats within one text, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéñ日", k=rng.randint(1, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    line, passage = prose(12), prose(60)
    texts = [None, "", " ", "\n\n", None, "x", "a" * 5_000, "ab" * 900 + "\n" + "ab" * 900, passage * 40]
    for i in range(60):
        own = prose(rng.randint(1, 80))
        texts += [own, f"{own}\n{line}", f"{own} {passage} {prose(5)}"][: 1 + i % 3]
    whole = prose(400)
    texts += [whole] * 5 + [whole.replace(words[i], words[i + 1]) for i in range(12)] + [f"  {line.upper()} \n{line}\r\n" + prose(3)]
    return [(3 * i - 20, t) for i, t in enumerate(texts)]


def test_near_duplicates_match_brute_force(documents):
    texts = made_up_texts()

    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    got = near_duplicates(documents(texts)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], group[i]) for i in prints}
    assert len(got) == len(texts)


def test_rows_without_an_id_lose_no_link(spark, monkeypatch):
    prints = [(5, 0), (None, 1), (9, 3), (None, 2), (20, 15), (None, 63), (7, 255), (None, 31 << 40)]  # a chain of links, partly over rows without an id
    monkeypatch.setattr("twofold.llm.simhash.fingerprints", lambda *_: spark.createDataFrame(prints, "doc_id long, fingerprint long"))
    got = {(r.doc_id, r.fingerprint): r.component_id for r in near_duplicates(None).collect()}
    assert got == {(5, 0): 5, (None, 1): 5, (9, 3): 5, (None, 2): 5, (20, 15): 5, (None, 63): 5, (7, 255): 5, (None, 31 << 40): None}


def test_an_odd_distance_is_refused(documents):
    with pytest.raises(ValueError):
        near_duplicates(documents([(1, "a")]), max_bits=3)


def test_a_long_chain_is_one_component(spark):
    order = list(range(400))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901), (901, 900), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 400)} | {901: 900}


@pytest.mark.parametrize("min_docs", [2, 5])
def test_repeated_lines_match_brute_force(documents, min_docs):
    texts = made_up_texts()
    key = lambda line: line.strip(BLANKS).encode().lower()
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            if len(line.strip(BLANKS)) >= 40:
                holders[key(line)].add(i)
    want = {}
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_docs or i == max(holders[key(x)])]
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    docs = documents(texts)
    got = apply_bitmaps(docs, repeated_line_bitmaps(docs, min_docs=min_docs))
    assert got.columns[: len(docs.columns)] == docs.columns
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in got.collect()} == want
    assert sum(dropped for _, dropped, _ in want.values())


def test_repeated_lines_of_rows_that_share_an_id(documents):
    line, own = "a line that all of these documents hold, " * 2, [f"own line {i}" for i in range(40)]
    texts = [(i, f"{line}\n{own[i]}") for i in range(5)]
    texts += [(1, texts[1][1])] * 3  # equal rows
    texts += [(2, "\n".join([*own, line, "end"])), (2, None), (9, line), (9, f"{line}\nlast")]
    docs = documents(texts)
    got = sorted((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in apply_bitmaps(docs, repeated_line_bitmaps(docs)).collect())
    want = [(i, 2, 1, own[i]) for i in (0, 1, 1, 1, 1, 2, 3, 4)]
    want += [(2, 42, 1, "\n".join([*own, "end"])), (2, 1, 0, ""), (9, 1, 0, line), (9, 2, 0, f"{line}\nlast")]
    assert got == sorted(want)


def without_repeats(texts):
    """Size, removed bytes, removed runs and the digest of what stays of each text, by brute force."""
    seen, want = set(), {}
    for i, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        kept = bytes(x for x, y in zip(data, gone) if not y)
        want[i] = (len(data), sum(gone), sum(g and not h for g, h in zip(gone, b"\0" + gone)), hashlib.md5(kept).hexdigest())
    return want


def measured(rows):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.md5(r.kept).hexdigest()) for r in rows}


def test_repeated_bytes_match_brute_force(documents):
    texts = made_up_texts()
    docs = documents(texts)
    assert measured(remove_spans(docs, repeated_spans(docs)).collect()) == without_repeats(texts)


def test_repeated_bytes_of_rows_that_share_an_id(documents):
    rng = random.Random(12)
    prose = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    passage, only, other, third = prose(130), prose(400), prose(300), prose(200)
    once, copy = f"{only}{passage}{prose(90)}", f"{third}{passage}"
    docs = documents([(1, once)] * 3 + [(2, copy), (2, copy), (3, other), (3, f"{other}{prose(150)}"), (3, None)])
    got = remove_spans(docs, repeated_spans(docs)).collect()
    kept = lambda i: [r.kept.decode() for r in got if r.doc_id == i]
    assert kept(1) == [once] * 3  # equal rows are one document
    assert kept(2) == [third] * 2
    assert len(kept(3)) == 3 and "".join(kept(3)).count(other) == 1  # one of the texts keeps what both hold


def test_a_line_in_many_contexts_is_not_searched_in_one_task(documents, monkeypatch):
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    line, ends = prose(95), [prose(80) for _ in range(40)]
    texts = [(i, prose(90) + line + (rng.choice(ends) if i % 9 == 0 else prose(80))) for i in range(6_000)]
    largest, search = [], repeated_bytes._repeats_in_shards

    def watched(pieces, length):
        anchors = pieces.groupBy("anchor").count()
        largest.append(anchors.agg(F.max("count")).first()[0] or 0)
        return search(pieces, length)

    monkeypatch.setattr(repeated_bytes, "_repeats_in_shards", watched)
    docs = documents(texts)
    want = without_repeats(texts)
    assert measured(remove_spans(docs, repeated_spans(docs)).collect()) == want
    assert sum(removed > 0 for _, removed, _, _ in want.values()) > 500
    assert largest[0] * 200 <= repeated_bytes.SHARD_BYTES


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(2)
    for _ in range(300):
        text = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randint(1, 40))]
        order = sorted(range(len(text)), key=lambda i: text[i:])
        assert suffix_array(np.array(text)).tolist() == order
        shared = common_prefixes(np.array(text), np.array(order), 99, np.array([0]))
        for a, b in zip(order, order[1:]):
            assert shared[b] == next((n for n in range(99) if text[a + n : a + n + 1] != text[b + n : b + n + 1] or b + n >= len(text)), 99)


def test_reordered_benchmark_items_are_found(spark, documents):
    rng = random.Random(3)
    item = [f"w{i}" for i in range(40)]
    halves = item[20:] + ["between"] + item[:20]
    filler = [f"f{rng.randrange(50)}" for _ in range(200)]
    texts = {
        1: " ".join(filler + item), 2: " ".join(filler[:50] + halves + filler[50:]), 3: " ".join(filler), 4: None, 5: "",
        6: " ".join(item[:12] + filler), 7: " ".join(item).upper().replace(" ", ", "), 8: " ".join(w for a in item for w in (a, "x")),
    }
    benchmark = spark.createDataFrame([(1, " ".join(item)), (9, " ".join(item)), (2, None), (3, "too short"), (None, "")], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.coverage, r.n_tiles) for r in leaked_items(documents(texts.items()), benchmark).collect()}
    assert got == {1: (1, 1.0, 1), 2: (1, 1.0, 2), 7: (1, 1.0, 1)}


def test_tiles_are_taken_longest_first():
    text, item = "a b c d e f x b c d e f g h".split(), "a b c d e f g h".split()
    assert greedy_tiles(text, item, 2) == [(7, 1, 7)]
    assert greedy_tiles(["a"] * 9, ["a"] * 4, 2) == [(0, 0, 4)]


def test_empty_tables(spark, documents):
    docs = documents([(1, "a")]).limit(0)
    assert near_duplicates(docs).isEmpty()
    assert apply_bitmaps(docs, repeated_line_bitmaps(docs)).isEmpty()
    assert remove_spans(docs, repeated_spans(docs)).isEmpty()
    assert leaked_items(docs, spark.createDataFrame([], "item_id long, text string")).isEmpty()
