"""Extract the main text of web pages."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm.page_layouts import labelled_pages
from twofold.llm.sequence_model import ChainModel, train

# Elements whose text a reader never sees as text of the page.
HIDDEN = frozenset("script style noscript template head title textarea select svg iframe object canvas".split())
# Elements within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that end when one of their kind begins.
SIBLINGS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
# Elements that may stand in a head; any other ends it, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
NAME = re.compile("[a-z]+")


@dataclass
class Block:
    """A run of text with no block element inside, and the elements around it."""

    text: list[str] = field(default_factory=list)
    linked: int = 0
    around: frozenset[str] = frozenset()
    main: bool = False


class BlockParser(HTMLParser):
    """Split a page, however broken its markup, into blocks in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str], bool]] = []
        self.blocks: list[Block] = [Block()]

    def end_head(self, whole: bool = False) -> None:
        """Close a head that is the innermost open element, or with ``whole`` also one that holds open elements."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == "head":
                del self.open[i:]
                break
            if not whole:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head(whole=tag == "body")
        if tag not in INLINE:
            self.blocks.append(Block())
            ends = SIBLINGS.get(tag, "p").split()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ends:
                    del self.open[i:]
                    break
                if self.open[i][0] not in INLINE:
                    break
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID:
            values = dict(attrs)
            names = NAME.findall(f"{values.get('class') or ''} {values.get('id') or ''} {values.get('role') or ''}".lower())
            outer = self.open[-1] if self.open else ("", frozenset(), False)
            self.open.append((tag, outer[1] | {f"<{tag}>", *names}, outer[2] or "data-main" in values))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.blocks.append(Block())
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        _, around, main = self.open[-1] if self.open else ("", frozenset(), False)
        if any(f"<{h}>" in around for h in HIDDEN):
            return
        block = self.blocks[-1]
        if not block.text:
            block.around, block.main = frozenset(x for x in around if x[1:-1] not in INLINE), main
        block.text.append(data)
        block.linked += len(data) * ("<a>" in around)


def page_blocks(html: str) -> list[tuple[str, Block]]:
    """Every block that has text, with its white space made single spaces."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    found = ((" ".join("".join(b.text).split()), b) for b in parser.blocks)
    return [(text, b) for text, b in found if text]


def block_features(text: str, block: Block) -> set[str]:
    """The elements around a block and the shape of its text, as names."""
    words = text.count(" ") + 1
    share = min(4, 5 * block.linked // len(text))
    marks = sum(text.count(c) for c in ".?!")
    return {
        "any", *block.around, f"words {min(6, words.bit_length())}", f"linked {share}", f"sentences {min(3, marks)}",
        *(["rights"] if "©" in text else []), *(["bars"] if " | " in text or "·" in text else []),
    }


@cache
def default_model() -> ChainModel:
    """The model trained on the library's labelled layouts."""
    return train_on_pages(labelled_pages())


def train_on_pages(pages: list[str]) -> ChainModel:
    """Fit a model to pages whose main-text elements carry the attribute ``data-main``."""
    parsed = [page_blocks(p) for p in pages]
    return train([([block_features(*b) for b in page], [int(b.main) for _, b in page]) for page in parsed if page])


def main_text(html: str | None, model: ChainModel) -> str:
    """The text of the blocks that the model labels as main text, joined by single spaces."""
    blocks = page_blocks(html or "")
    return " ".join(text for (text, _), main in zip(blocks, model.decode([block_features(*b) for b in blocks])) if main)


def extract_main_text(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """Add ``text`` to ``page_id`` and ``url``: the article of every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments,
    scripts, styles and markup are left out.  A null or empty page, or one with
    no main text, gives an empty text.  Broken and truncated markup is read as
    far as it goes.
    """
    model = model or default_model()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = pa.array((main_text(h.as_py(), model) for h in part.column("html")), pa.string())
            yield pa.record_batch([part.column("page_id"), part.column("url"), texts], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(batches, "page_id long, url string, text string")
