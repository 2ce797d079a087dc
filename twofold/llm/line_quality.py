"""Judge documents by what is left of them once bad lines are gone."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes that go on with a character of UTF-8 text.
LATER_BYTES = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
# Marks that do not stand within words, as apostrophes and hyphens do.
MARKS = b"!\"#$%&()*+,./:;<=>?@[\\]^_`{|}~"
# What stands between the entries of a menu or a path of links.
SEPARATORS = frozenset(x.encode() for x in ("|", "||", "/", ">", ">>", "*", "·", "•", "»", "›", "→"))
# Entries that make up a whole line only in menus.
MENU = frozenset(
    b"home|menu|search|login|log in|logout|log out|sign in|sign up|register|next|previous|next page|previous page|back to top|top|contact|"
    b"contact us|about|about us|sitemap|site map|share|print|read more|more|skip to content|startseite|suche|anmelden|kontakt|impressum|"
    b"accueil|recherche|connexion|inicio|buscar|iniciar sesi\xc3\xb3n|contacto".split(b"|")
)
# Phrases of notices that sites put on every page.
NOTICES = (
    b"all rights reserved", b"alle rechte vorbehalten", b"tous droits r\xc3\xa9serv\xc3\xa9s", b"todos los derechos reservados", b"terms of use", b"terms of service",
    b"privacy policy", b"cookie policy", b"we use cookies", b"uses cookies", b"accept cookies", b"enable javascript", b"javascript is disabled",
    b"lorem ipsum", b"subscribe to our newsletter", b"click here to", b"powered by",
)
COLUMNS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(),
    "punctuation_words": pa.int64(), "navigation_words": pa.int64(), "boilerplate_words": pa.int64(), "cleaned": pa.string(),
}


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules for one line.

    ``max_marks``: punctuation marks for each word; prose has one for every
    four to ten words.  ``min_separators``: separators of a menu for each
    other word.  ``notice_words``: a line with a notice's phrase goes only if it
    is no longer than this, so an article on the subject stays.
    ``max_stutter``: words that equal the word before them, as in filler text.
    """

    max_marks: float = 0.75
    min_separators: float = 0.25
    notice_words: int = 40
    max_stutter: float = 0.5

    def failed(self, line: bytes) -> str | None:
        """The first rule that a line of UTF-8 text fails: ``punctuation``, ``navigation``, ``boilerplate`` or none."""
        words = line.split()
        if not words:
            return None
        entries = [w for w in words if w not in SEPARATORS]
        separators = len(words) - len(entries)
        if separators > 1 and separators >= self.min_separators * len(entries):
            return "navigation"
        if len(entries) <= 4 and b" ".join(entries).lower().strip(MARKS) in MENU:
            return "navigation"
        if len(line) - len(line.translate(None, MARKS)) > self.max_marks * len(words) + 2:
            return "punctuation"
        if len(words) <= self.notice_words and any(x in (low := line.lower()) for x in NOTICES):
            return "boilerplate"
        if len(words) > 3 and sum(map(eq, words, words[1:])) > self.max_stutter * len(words):
            return "boilerplate"
        return None


def repeated_window_words(words: list[bytes], width: int = 8) -> int:
    """How many words lie in a run of ``width`` words that the text holds twice or more.

    Runs are numbered by joining the numbers of two shorter ones, so equal
    numbers mean equal words.
    """
    if len(words) <= width:
        return 0
    numbers: dict[bytes, int] = {}
    rank = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    size = 1
    while size < width:
        step = min(size, width - size)
        rank = np.unique(rank[:-step] * (rank.max() + 1) + rank[step:], return_inverse=True)[1]
        size += step
        if rank.max() + 1 == len(rank):  # no run of this size occurs twice, so no longer one does
            return 0
    starts = np.flatnonzero(np.bincount(rank)[rank] > 1)
    change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + width, minlength=len(words) + 1)
    return int((np.cumsum(change) > 0).sum())


def measure(text: str | None, rules: LineRules = LineRules()) -> tuple:
    """The values of ``COLUMNS`` for one text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    word_chars = len(b"".join(words).translate(None, LATER_BYTES))
    lost = dict.fromkeys(("punctuation", "navigation", "boilerplate"), 0)
    seen: set[bytes] = set()
    repeated, kept = 0, []
    for line in data.split(b"\n"):
        repeated += line in seen and not line.isspace() and line != b""
        seen.add(line)
        rule = rules.failed(line)
        if rule:
            lost[rule] += len(line.split())
        else:
            kept.append(line)
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    cleaned = b"\n".join(kept).decode("utf-8", "surrogatepass")
    return len(words), word_chars, symbols, repeated, repeated_window_words(words), *lost.values(), cleaned


def clean_lines(docs: DataFrame, rules: LineRules = LineRules(), min_words: int = 20, max_repeated: float = 0.3, max_lost: float = 0.3) -> DataFrame:
    """Drop the lines of every whole text that are no prose, and judge the text by what it lost.

    Returns one row per row of ``docs``: ``doc_id``; ``n_words`` (split at ASCII
    white space), ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in runs of eight that occur twice or more) of the
    input; the words in lines that each rule removed (``punctuation_words``,
    ``navigation_words``, ``boilerplate_words``); ``cleaned``, the lines left;
    ``base_failed`` and ``kept``.

    A text fails at once if it has fewer than ``min_words`` words or more than
    ``max_repeated`` of them lie in repeated runs.  Any other is kept unless
    more than ``max_lost`` of its words were in removed lines.  Null counts as
    an empty text, which fails.  Each row is judged on its own: repeated rows
    and rows without an id are no special case, and other columns are ignored.
    """

    def judged(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = [measure(x.as_py(), rules) for x in part.column("text")]
            columns = zip(*rows) if rows else [()] * len(COLUMNS)
            yield pa.record_batch([part.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, COLUMNS.values()))], ["doc_id", *COLUMNS])

    kinds = ", ".join(f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in COLUMNS.items())
    out = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judged, f"doc_id long, {kinds}")
    # Percentages of whole numbers, so that no rounding decides.
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > round(100 * max_repeated) * F.col("n_words"))
    lost = F.col("punctuation_words") + F.col("navigation_words") + F.col("boilerplate_words")
    return out.withColumn("base_failed", base).withColumn("kept", ~base & (100 * lost <= round(100 * max_lost) * F.col("n_words")))
