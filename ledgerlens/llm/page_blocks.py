"""Web pages as sequences of text blocks, and made-up pages to learn from."""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import numpy as np

PATH = 96

_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SILENT = frozenset("script style noscript template title textarea select option button svg iframe object".split())
# Opening one of these ends an open paragraph.
_ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
# Opening the first ends an open one of the second, unless one of the third lies between.
_ENDS_LIKE = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
}
_NAME = re.compile(r"[a-z]+")


@lru_cache(maxsize=100_000)
def place(name: str, size: int) -> int:
    """The place of a name in a vector of hashed names."""
    return crc32(name.encode("utf-8", "surrogatepass")) % size


class Path(NamedTuple):
    """The tags around a block, with their classes and ids: the nearest four names, and hashed counts of all."""

    nearest: tuple[str, ...]
    counts: np.ndarray


_TOP = Path((), np.zeros(PATH, np.float32))


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Path]] = []
        self.opened: Counter[str] = Counter()
        self.blocks: list[tuple[Path, str, int]] = []
        self.text: list[str] = []
        self.linked = self.silent = 0

    def path(self) -> Path:
        return self.open[-1][1] if self.open else _TOP

    def end_block(self):
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.path(), text, min(self.linked, len(text))))
        self.text, self.linked = [], 0

    def finish(self):
        HTMLParser.close(self)
        self.end_block()

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag not in _INLINE:
            self.end_block()
        if tag in _ENDS_PARAGRAPH:
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] == "p":
                    self.leave(at)
                    break
                if self.open[at][0] not in _INLINE:
                    break
        like, between = _ENDS_LIKE.get(tag, ((), ()))
        if any(self.opened[t] for t in like):
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in like:
                    self.leave(at)
                    break
                if self.open[at][0] in between:
                    break
        if tag not in _VOID:
            named = [v for k, v in attrs if v and k in ("class", "id", "role")]
            names = [tag, *("." + w for v in named for w in _NAME.findall(v.lower()))]
            above = self.path()
            counts = above.counts.copy()
            for name in names:
                counts[place(name, PATH)] += 1
            self.open.append((tag, Path((*above.nearest, *names)[-4:], counts)))
            self.opened[tag] += 1
            self.silent += tag in _SILENT

    def leave(self, at):
        for tag, _ in self.open[at:]:
            self.silent -= tag in _SILENT
            self.opened[tag] -= 1
        del self.open[at:]

    def handle_endtag(self, tag):
        if not self.opened[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if tag not in _INLINE:
                    self.end_block()
                self.leave(at)
                break

    def handle_data(self, data):
        if not self.silent:
            self.text.append(data)
            if any(tag == "a" for tag, _ in self.open[-3:]):
                self.linked += len(data)


def page_blocks(html: str | None) -> list[tuple[Path, str, int]]:
    """(path, text, letters in links) of each text block in page order.

    Character references are decoded and white space inside a block becomes one
    blank. Scripts, styles and form fields hold no text. Broken markup is read
    as far as it goes.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.finish()
    return parser.blocks


_KEPT = ["article", "main", "article.post", "div.content", "div.article-body", "section.story", "div.entry", "div.main-text", "div"]
_DROPPED = {
    "nav": "home about contact menu news topics", "div.menu": "home products login search", "header": "welcome search login site",
    "div.header": "site logo sign in", "footer": "© copyright privacy terms imprint rights reserved", "div.footer": "© contact privacy all rights",
    "aside": "related popular most read trending", "div.sidebar": "related links archive tags recent", "div.ad": "buy now sale offer",
    "div.advert": "sponsored offer discount", "div.banner": "sale free shop", "div.cookie-notice": "we use cookies accept consent",
    "div.notice": "notice please subscribe update your browser", "form": "email name subscribe send", "form.newsletter": "sign up newsletter email",
    "section.comments": "reply says comment wrote ago agree", "div.comment": "reply says great thanks", "ul.breadcrumb": "home section page",
    "div.share": "share tweet like", "div.related": "read more also", "div.popup": "close subscribe", "div.promo": "deal save",
}


def made_up_pages(count: int, seed: int = 5) -> list[tuple[str, list[bool]]]:
    """Pages invented for training: their html and, per block, whether it belongs to the main text."""
    rng = random.Random(seed)
    sounds = ["ta", "re", "in", "lo", "mi", "der", "est", "qu", "un", "za", "ór", "ü", "th", "en"]

    def prose(least, most):
        return " ".join("".join(rng.choices(sounds, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most)))

    def wrap(where, inner):
        tag, _, name = where.partition(".")
        attribute = rng.choice(["class", "class", "id"])
        return f'<{tag} {attribute}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"

    def dropped(kept):
        where = rng.choice(list(_DROPPED))
        blocks = rng.randint(1, 5)
        tag = rng.choice(["li", "p", "div", "li"])
        inner = ""
        for _ in range(blocks):
            text = " ".join(rng.choices(_DROPPED[where].split(), k=rng.randint(0, 3))) + " " + prose(1, rng.choice([3, 12, 40]))
            inner += f"<{tag}><a href='/x'>{text}</a></{tag}>" if rng.random() < 0.5 else f"<{tag}>{text}</{tag}>"
        kept += [False] * blocks
        return wrap(where, inner)

    pages = []
    for _ in range(count):
        kept: list[bool] = []
        html = "".join(dropped(kept) for _ in range(rng.randint(0, 4)))
        body = ""
        if rng.random() < 0.8:
            body, kept = f"<h1>{prose(2, 12)}</h1>", [*kept, True]
        for _ in range(rng.randint(1, 9)):
            tag = rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td"])
            body += f"<{tag}>{prose(1, rng.choice([6, 30, 90]))}</{tag}>"
            kept.append(True)
            if rng.random() < 0.06:
                body += dropped(kept)
        if rng.random() < 0.2:
            body += dropped(kept)
        html += wrap(rng.choice(_KEPT), body)
        html += "".join(dropped(kept) for _ in range(rng.randint(0, 4)))
        pages.append((f"<html><body>{html}</body></html>", kept))
    return pages
