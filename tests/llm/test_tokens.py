"""Token counts and packing against the tokenizer libraries, on made-up texts."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from twofold.llm.packing import pack
from twofold.llm.token_counts import PieceCounter, token_counts
from twofold.llm.word_tokens import WordTokens

ODD = [None, "", " ", "<|endoftext|> <s> x", "don't WE'LL '", "a\x85b\xa0c", "ΣΑΣ İ", "日本語 テスト", "ab\x01cd\x00", "É ß × “q” …", "é" * 9_000, "a b " * 9_000]


def random_texts(seed, count, most):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeéüß ÀÉ '’.,-!012\n\t\"“&<|>тS日", k=rng.randint(1, most))) for _ in range(count)]


def test_word_tokens_are_the_librarys():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, words = Tokenizer.from_file(path), WordTokens(path)
    vocabulary = [library.decode([i]) for i in range(0, 49_406, 7)]
    for text in [*filter(None, ODD), *random_texts(1, 1_000, 80), *vocabulary]:
        assert words.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("chunk, overlap", [(64, 8), (700, 30)])
def test_spliced_chunks_count_like_whole_texts(chunk, overlap):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*filter(None, ODD), *random_texts(2, 200, 3_000)]
    assert PieceCounter(path, chunk, overlap).counts(texts) == [len(x) for x in SentencePieceProcessor(model_file=path).encode(texts)]


def test_long_texts_without_spaces_take_time_in_proportion():
    """Random Chinese characters, made up for the test, and one repeated letter."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter, encoded = PieceCounter(path, 4_096), []
    ends = counter._ends
    counter._ends = lambda text, start, stop: encoded.append(min(stop, len(text)) - start) or ends(text, start, stop)
    for text in ("".join(random.Random(4).choices([chr(x) for x in range(0x4E00, 0x9000)], k=300_000)), "a" * 300_000):
        encoded.clear()
        assert counter.counts([text]) == [len(SentencePieceProcessor(model_file=path).encode(text))]
        assert sum(encoded) < 3 * len(text)


def test_token_counts_of_a_table(documents):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(documents(enumerate(ODD))).collect()}
    sizes = [len(library.encode(t or "")) for t in ODD]
    assert got == {i: (len((t or "").encode()), n, n > 4096) for i, (t, n) in enumerate(zip(ODD, sizes))}


@pytest.mark.parametrize("parts", [1, 40])
def test_packing_keeps_every_token_once(documents, parts):
    texts = ODD + random_texts(3, 200, 2_000)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = [np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in texts]
    pieces, places = defaultdict(list), defaultdict(list)
    for r in pack(documents(enumerate(texts)).repartition(parts), size=512, windows=4).collect():
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert (len(part), zlib.crc32(part.tobytes()), len(ids[r.doc_id])) == (r.length, r.ids_crc32, r.doc_tokens)
        pieces[r.doc_id].append((r.start, r.length))
        places[r.sequence_id].append((r.offset, r.length))
    ends = lambda spans: [0, *np.cumsum([n for _, n in sorted(spans)]).tolist()]
    assert all(ends(pieces[i])[:-1] == [s for s, _ in sorted(pieces[i])] and ends(pieces[i])[-1] == len(x) for i, x in enumerate(ids))
    assert all(ends(p)[:-1] == [s for s, _ in sorted(p)] and ends(p)[-1] <= 512 for p in places.values())
    assert 512 * len(places) - sum(map(len, ids)) < 0.04 * sum(map(len, ids))


def test_an_empty_table_packs_to_nothing(documents):
    assert pack(documents([(1, "a")]).limit(0)).isEmpty()
