"""Labelled pages in common layouts, to train the main-text model.

Elements that hold main text carry the attribute ``data-main``.  The words are
made up, so that the model learns from layout, names and the shape of text and
works alike in any language.
"""

from __future__ import annotations

import random

SYLLABLES = "ba de ki lo mu na pe ri so tu va zé chi dra fel gor hin jas ket lun".split()

# Names that pages give to the parts around the main text, and to the main text.
HEADER = "header masthead top site-header page-header branding topbar"
MENU = "menu nav navbar navigation main-menu breadcrumb breadcrumbs links tabs"
SIDEBAR = "sidebar side widget related related-posts recommended popular rail more trending tags"
NOTICE = "notice cookie cookie-notice consent gdpr alert message popup modal paywall"
ADVERT = "ad ads advert advertisement sponsored promo promotion banner ad-slot adbox"
FORM = "newsletter subscribe signup search login contact-form form"
COMMENTS = "comments comment comment-list discussion replies reply responses reader-comments disqus"
FOOTER = "footer bottom copyright site-footer page-footer legal colophon"
SHARE = "share social share-buttons byline author-box meta toolbar"
MAIN = "content main article post entry story body post-content article-body entry-content text page-content"


class Layout:
    """Write one random page."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        rng = self.rng
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high)))

    def sentences(self, most: int) -> str:
        return " ".join(self.words(3, 20).capitalize() + self.rng.choice([".", ".", ".", "?", "!"]) for _ in range(self.rng.randint(1, most)))

    def box(self, names: str, tags: str, inner: str) -> str:
        """``inner`` in an element that has a telling tag, a telling name, or both."""
        rng = self.rng
        tag = rng.choice(tags.split())
        named = tag in ("div", "section", "ul", "td", "span", "p") or rng.random() < 0.5
        attribute = f' {rng.choice(["class", "class", "id"])}="{rng.choice(names.split())}"' if named else ""
        return f"<{tag}{attribute}>{inner}</{tag}>"

    def links(self, low: int = 2, high: int = 9) -> str:
        items = [f'<a href="/{i}">{self.words(1, 3)}</a>' for i in range(self.rng.randint(low, high))]
        return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>" if self.rng.random() < 0.7 else " | ".join(items)

    def around(self, kind: str) -> str:
        """One part of the page that is not main text."""
        rng = self.rng
        text = rng.choice([lambda: self.words(1, 8), lambda: self.sentences(3)])
        return {
            "header": lambda: self.box(HEADER, "header div div", rng.choice([self.links(), f"<h1>{self.words(1, 4)}</h1><p>{self.words(2, 6)}</p>"])),
            "menu": lambda: self.box(MENU, "nav nav div ul", self.links()),
            "sidebar": lambda: self.box(SIDEBAR, "aside aside div section", f"<h3>{self.words(1, 3)}</h3>" + rng.choice([self.links(), f"<p>{self.sentences(3)}</p>"])),
            "notice": lambda: self.box(NOTICE, "div div section", f"<p>{text()}</p><button>{self.words(1, 2)}</button>"),
            "advert": lambda: self.box(ADVERT, "div div aside section", rng.choice([text(), f"<p>{text()}</p>", f'<a href="/x">{text()}</a>'])),
            "form": lambda: self.box(FORM, "form form div", f"<form><label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button><p>{text()}</p></form>"),
            "comments": lambda: self.box(COMMENTS, "div div section ul", f"<h3>{self.words(1, 3)}</h3>" + "".join(f"<div><b>{self.words(1, 2)}</b><p>{self.sentences(4)}</p></div>" for _ in range(rng.randint(1, 6)))),
            "footer": lambda: self.box(FOOTER, "footer footer div", rng.choice(["&copy; 2024 ", "© ", ""]) + self.words(1, 6) + rng.choice(["", " &middot; " + self.words(1, 3), self.links(1, 5)])),
            "share": lambda: self.box(SHARE, "div div ul span", rng.choice([self.links(1, 4), self.words(1, 4)])),
        }[kind]()

    def main(self) -> str:
        rng, mark = self.rng, " data-main"
        parts = [f"<h1{mark}>{self.words(2, 10)}</h1>"] if rng.random() < 0.85 else []
        for _ in range(rng.choice([1, 2, 4, 8, 14])):
            parts.append(rng.choices([
                lambda: f"<p{mark}>{self.sentences(8)}</p>",
                lambda: f"<p{mark}>{self.words(1, 6)}",
                lambda: f'<p{mark}><b>{self.words(2, 8)}</b><br>{self.sentences(3)} <a href="/y">{self.words(1, 3)}</a> {self.sentences(2)}</p>',
                lambda: f"<h2{mark}>{self.words(1, 7)}</h2>",
                lambda: f"<ul{mark}>" + "".join(f"<li>{self.words(1, 15)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>",
                lambda: f"<blockquote{mark}>{self.sentences(3)}</blockquote>",
                lambda: f"<table{mark}><tr><td>{self.words(1, 3)}</td><td>{self.words(1, 3)}</td></tr></table>",
                lambda: self.around(rng.choice(["advert", "share", "sidebar", "form", "notice"])),
            ], weights=[10, 2, 3, 2, 1, 1, 0.5, 1.5])[0]())
        return self.box(MAIN, "article article main div div section td", "".join(parts))

    def page(self) -> str:
        rng = self.rng
        before = [self.around(k) for k in ("notice", "header", "menu", "advert", "sidebar") if rng.random() < 0.5]
        after = [self.around(k) for k in ("share", "comments", "sidebar", "form", "advert", "footer") if rng.random() < 0.5]
        body = "".join(before) + self.main() + "".join(after)
        for _ in range(rng.randint(0, 2)):
            body = f'<div class="{rng.choice(["wrapper", "container", "page", "row", "site"])}">{body}</div>'
        return f"<html><head><title>{self.words(1, 5)}</title></head><body>{body}</body></html>"


def labelled_pages(count: int = 300) -> list[str]:
    """Always the same ``count`` pages."""
    return [Layout(seed).page() for seed in range(count)]
