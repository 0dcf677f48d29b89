"""Product cards and page landmarks from landed HTML, parsed per page inside Spark tasks.

Pages are parsed with the standard library's ``html.parser`` in ``mapInPandas``: Arrow moves
batches of pages to Python, each page is parsed once, and only the extracted text comes back.
Selectors are class names and tag names passed as arguments, so other page layouts need no code.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallyspark.session import ship_package

# Elements that never have an end tag.
VOID_TAGS = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
                       "source", "track", "wbr"))

# Card container class and the classes of its fields on the landed grocery pages.
CARD_CLASS = "sku-card"
CARD_FIELDS = (("name", "sku-name"), ("pack", "sku-pack"), ("price", "sku-price"), ("mrp", "sku-mrp"))


class PageParser(HTMLParser):
    """Collect card fields, the title, the first h1 and the texts of links inside nav."""

    def __init__(self, card_class: str = CARD_CLASS, fields: Sequence[tuple[str, str]] = CARD_FIELDS):
        super().__init__(convert_charrefs=True)
        self.card_class = card_class
        self.fields = list(fields)
        self.stack: list[list] = []          # [tag, captures opened by this element]
        self.cards: list[dict] = []
        self.open_cards: list[tuple[int, dict]] = []  # cards may lie inside cards that were never closed
        self.captures: dict[int, list[str]] = {}
        self.capture_target: dict[int, tuple[str, object]] = {}
        self.next_id = 0
        self.title: str | None = None
        self.h1: str | None = None
        self.nav_links: list[str] | None = None
        self.nav_depth: int | None = None

    def _open_capture(self, target: tuple[str, object]) -> int:
        cid = self.next_id
        self.next_id += 1
        self.captures[cid] = []
        self.capture_target[cid] = target
        return cid

    def _close_capture(self, cid: int) -> None:
        text = "".join(self.captures.pop(cid))
        kind, where = self.capture_target.pop(cid)
        if kind == "field":
            card, name = where
            if card.get(name) is None:
                card[name] = text
        elif kind == "title" and self.title is None:
            self.title = text
        elif kind == "h1" and self.h1 is None:
            self.h1 = text
        elif kind == "nav_link" and self.nav_links is not None:
            self.nav_links.append(text)

    def handle_starttag(self, tag, attrs):
        classes = set()
        for k, v in attrs:
            if k == "class" and v:
                classes.update(v.split())
        opened = []
        if self.card_class in classes:
            self.cards.append({name: None for name, _ in self.fields})
            self.open_cards.append((len(self.stack), self.cards[-1]))
        elif self.open_cards:
            card = self.open_cards[-1][1]
            for name, cls in self.fields:
                if cls in classes and card.get(name) is None:
                    opened.append(self._open_capture(("field", (card, name))))
        if tag == "title" and self.title is None:
            opened.append(self._open_capture(("title", None)))
        if tag == "h1" and self.h1 is None:
            opened.append(self._open_capture(("h1", None)))
        if tag == "nav" and self.nav_depth is None:
            self.nav_depth = len(self.stack)
            if self.nav_links is None:
                self.nav_links = []
        if tag == "a" and self.nav_depth is not None:
            opened.append(self._open_capture(("nav_link", None)))
        if tag in VOID_TAGS:
            for cid in opened:
                self._close_capture(cid)
            return
        self.stack.append([tag, opened])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack and self.stack[-1][0] == tag:
            self._pop()

    def _pop(self) -> None:
        _, opened = self.stack.pop()
        for cid in opened:
            self._close_capture(cid)
        depth = len(self.stack)
        while self.open_cards and depth <= self.open_cards[-1][0]:
            self.open_cards.pop()
        if self.nav_depth is not None and depth <= self.nav_depth:
            self.nav_depth = None

    def handle_endtag(self, tag):
        if not any(t == tag for t, _ in self.stack):
            return
        while self.stack:
            top = self.stack[-1][0]
            self._pop()
            if top == tag:
                break

    def handle_data(self, data):
        for parts in self.captures.values():
            parts.append(data)

    def finish(self) -> "PageParser":
        self.close()
        while self.stack:
            self._pop()
        return self


def parse_page(html: str | None) -> PageParser:
    p = PageParser()
    if html:
        p.feed(html)
    return p.finish()


CARD_SCHEMA = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("pos", T.IntegerType()),
                            T.StructField("name", T.StringType()), T.StructField("pack", T.StringType()),
                            T.StructField("price", T.StringType()), T.StructField("mrp", T.StringType())])

CARD_STRUCT = T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("name", T.StringType()),
                            T.StructField("pack", T.StringType()), T.StructField("price", T.StringType()),
                            T.StructField("mrp", T.StringType())])

LANDMARK_SCHEMA = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
                                T.StructField("title", T.StringType()),
                                T.StructField("h1", T.StringType()),
                                T.StructField("nav_links", T.ArrayType(T.StringType())),
                                T.StructField("card_list", T.ArrayType(CARD_STRUCT))])


def _cards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {"page_id": [], "pos": [], "name": [], "pack": [], "price": [], "mrp": []}
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for pos, card in enumerate(parse_page(html).cards):
                out["page_id"].append(int(page_id))
                out["pos"].append(pos)
                for k in ("name", "pack", "price", "mrp"):
                    out[k].append(card.get(k))
        yield pd.DataFrame(out, columns=list(out))


def _landmarks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        urls = pdf["url"] if "url" in pdf else [None] * len(pdf)
        for page_id, url, html in zip(pdf["page_id"], urls, pdf["html"]):
            p = parse_page(html)
            strip = (lambda s: s.strip() if s is not None else None)
            links = [t.strip() for t in p.nav_links] if p.nav_links is not None else None
            cards = [{"pos": i, "name": c.get("name"), "pack": c.get("pack"), "price": c.get("price"), "mrp": c.get("mrp")}
                     for i, c in enumerate(p.cards)]
            rows.append((int(page_id), url, strip(p.title), strip(p.h1), links, cards))
        yield pd.DataFrame(rows, columns=["page_id", "url", "title", "h1", "nav_links", "card_list"])


def extract_cards(pages: DataFrame) -> DataFrame:
    """One row per product card (page_id, 0-based pos, raw name/pack/price/mrp text or NULL)."""
    ship_package(pages.sparkSession)
    return pages.select("page_id", "html").mapInPandas(_cards, CARD_SCHEMA)


def extract_landmarks(pages: DataFrame) -> DataFrame:
    """Per page, from one parse: trimmed title, first h1, nav link texts in order, and its cards."""
    ship_package(pages.sparkSession)
    cols = ["page_id", "url", "html"] if "url" in pages.columns else ["page_id", "html"]
    return pages.select(*cols).mapInPandas(_landmarks, LANDMARK_SCHEMA)
