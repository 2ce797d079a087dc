"""Token ids of the lower-casing, end-of-word vocabulary, fast for plain Latin text."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Marks the end of a word; it cannot occur in a plain text.
END = "\x01"
# Characters on which Python and the vocabulary's own rules agree about case,
# letters, digits and white space.
PLAIN = re.compile("[\t\n\x0b\x0c\r -~\xa1-\xa9\xab-\xb1\xb4\xb6-\xb8\xbb\xbf-\xff‐-‧€]*")
WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\xdf-\xf6\xf8-\xff]+|[0-9]|[^\\sa-z0-9\xdf-\xf6\xf8-\xff]+")


class WordTokens:
    """Encode texts exactly as the ``tokenizers`` library does with the vocabulary at ``path``.

    The library spends most of its time on tracking offsets through its text
    rules.  Plain texts therefore go through the same merges in ``tiktoken``,
    with each word's end written as a byte of its own; all other texts, and
    those that may hold special strings, go through the library itself.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            text = f.read()
        self.library = Tokenizer.from_str(text)
        model = json.loads(text)["model"]
        if model["end_of_word_suffix"] != "</w>":
            raise ValueError(f"{path} holds no end-of-word vocabulary")
        # Byte-level vocabularies write unprintable bytes as characters from U+0100 on.
        shown = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
        hidden = [b for b in range(256) if b not in shown]
        letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}

        def raw(token: str) -> bytes:
            word = token.removesuffix("</w>")
            return bytes(letters[c] for c in word) + (END.encode() if word != token else b"")

        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
        single = [bytes([b]) for b in range(256)]
        order = dict.fromkeys([*single, *(b + END.encode() for b in single), *map(raw, merged)])
        ids = {raw(t): i for t, i in model["vocab"].items() if not t.startswith("<|")}
        self.ids = np.array([ids.get(b, -1) for b in order], np.int64)
        self.merges = tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks={b: i for i, b in enumerate(order)}, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, without added special tokens."""
        if "<|" in text or not PLAIN.fullmatch(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        words = WORDS.findall(text.lower())
        if not words:
            return np.empty(0, np.uint32)
        return self.ids[self.merges.encode_ordinary(END.join(words) + END)].astype(np.uint32)
