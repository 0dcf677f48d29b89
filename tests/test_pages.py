"""Product-page jobs on hand-made pages and against a brute-force reading of the landed pages."""

from __future__ import annotations

import datetime as dt
import html as htmllib
import os
import re

import pandas as pd

from tallyspark.plans import pages as P


def _card(name=None, pack=None, price=None, mrp=None) -> str:
    parts = ['<div class="sku-card"><a href="/x"><img src="/i.jpg"></a>']
    if name is not None:
        parts.append(f'<h3 class="sku-name">{name}</h3>')
    if pack is not None:
        parts.append(f'<span class="sku-pack">{pack}</span>')
    if price is not None:
        parts.append(f'<span class="sku-price">{price}</span>')
    if mrp is not None:
        parts.append(f'<span class="sku-mrp">{mrp}</span>')
    return "".join(parts) + "<button>Add</button></div>"


def _page(title, cards, nav=("Home", "Fruits &amp; Veg")) -> str:
    links = "".join(f'<li><a href="/{i}">{t}</a></li>' for i, t in enumerate(nav))
    return (f"<html><head><title> {title} </title></head><body><nav><ul>{links}</ul></nav><h1>Shop</h1>"
            f"<main>{''.join(cards)}</main><h1>Second</h1></body></html>")


def _write_pages(spark, folder, rows):
    # Made-up pages for the test, not real shop data.
    pdf = pd.DataFrame(rows, columns=["page_id", "url", "fetched_at", "html"])
    spark.createDataFrame(pdf, "page_id long, url string, fetched_at timestamp, html string") \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "product_pages.parquet"))


def test_cards_prices_and_summary(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, "u1", t, _page("One", [_card("  Apple\n ", "500 g", "₹120", "₹150"), _card("Rice", "1.5 KG", "₹99.50"),
                                   _card("Salt", None, "₹20", "₹25"), _card("Eggs", "6 pcs", "₹60"),
                                   _card("Caf&eacute; Mix", "2kg", "₹881", "₹1181")])),
        (2, "u2", t, _page("Two", [_card("Apple", "1 kg", "₹200", "₹210"), _card("Tea", "250 g"),
                                   _card("Dal", "1kg", "₹100", "₹90")])),
        (3, "u3", t, _page("Empty", [])),
        (4, "u4", t, _page("Only odd", [_card("Soap", "3 pcs", "₹10")])),
    ]
    _write_pages(spark, scratch, rows)
    cards = sorted(tuple(r) for r in P.product_cards(spark, scratch).collect())
    assert (1, 0, "  Apple\n ", "500 g", "₹120", "₹150") in cards
    assert (1, 2, "Salt", None, "₹20", "₹25") in cards
    assert (1, 4, "Café Mix", "2kg", "₹881", "₹1181") in cards
    assert len(cards) == 9
    prices = {r["name"]: (r["price_per_kg"], r["mrp_per_kg"], r["page_id"]) for r in P.product_prices(spark, scratch).collect()}
    assert prices == {"Apple": (240, 300, 1), "Rice": (66, 0, 1), "Café Mix": (440, 590, 1), "Dal": (100, 90, 2)}
    summary = {r["page_id"]: r for r in P.page_summary(spark, scratch).collect()}
    assert summary[1]["title"] == "One" and summary[1]["h1"] == "Shop"
    assert summary[1]["nav_links"] == ["Home", "Fruits & Veg"]
    assert (summary[1]["cards"], summary[1]["usable"], summary[1]["status"]) == (5, 3, "ok")
    assert (summary[3]["cards"], summary[3]["status"]) == (0, "no_cards")
    assert (summary[4]["usable"], summary[4]["status"]) == (0, "no_usable")
    ranks = {(r["side"], r["rank"]): r["name"] for r in P.price_rankings(spark, scratch).collect()}
    assert ranks[("top", 1)] == "Café Mix" and ranks[("bottom", 1)] == "Rice" and ranks[("top", 4)] == "Rice"
    disc = {(r["side"], r["rank"]): (r["name"], r["discount"]) for r in P.discount_rankings(spark, scratch).collect()}
    assert disc[("top", 1)] == ("Café Mix", 150) and disc[("bottom", 1)] == ("Dal", -10)
    assert len(disc) == 6


def test_cards_match_brute_force_on_landed_pages(spark, small):
    got = {(r["page_id"], r["pos"]): (r["name"], r["price"]) for r in P.product_cards(spark, small).collect()}
    want = {}
    for r in spark.read.parquet(f"{small}/product_pages.parquet").collect():
        chunks = r["html"].split('class="sku-card"')[1:]
        for pos, chunk in enumerate(chunks):
            chunk = chunk.split('class="sku-card"')[0]
            name = re.search(r'class="sku-name">(.*?)</', chunk, re.S)
            price = re.search(r'class="sku-price">(.*?)</', chunk, re.S)
            want[(r["page_id"], pos)] = (htmllib.unescape(name.group(1)) if name else None,
                                         htmllib.unescape(price.group(1)) if price else None)
    assert got == want


def test_price_history(spark, tmp_path):
    """A price that returns begins a new period; the first card of a fetch counts."""
    day = lambda d: dt.datetime(2024, 1, d)
    prices = [(1, 1, 10), (2, 2, 10), (3, 3, 12), (4, 3, 99), (5, 4, 10)]
    _write_pages(spark, str(tmp_path), [(page, "/u", day(d), _page("t", [_card(" Figs ", "1 kg", f"₹{price}"), _card("", "1 kg", "₹5"), _card("Figs", "1 kg", "₹1")]))
                                        for page, d, price in prices])
    rows = sorted(tuple(r) for r in P.price_history(spark, str(tmp_path)).collect())
    assert rows == [("Figs", day(1), day(3), 10, None, 2), ("Figs", day(3), day(4), 12, 2, 1), ("Figs", day(4), None, 10, -2, 1)]


def test_cards_inside_unclosed_cards_are_counted(spark, tmp_path):
    page = _page("t", ['<div class="sku-card"><h3 class="sku-name">Open</h3>', _card("Next", "1 kg", "₹5")])
    _write_pages(spark, str(tmp_path), [(1, "/u", dt.datetime(2024, 1, 1), page)])
    assert [(r.pos, r.name) for r in P.product_cards(spark, str(tmp_path)).orderBy("pos").collect()] == [(0, "Open"), (1, "Next")]


def test_amounts_beyond_all_measure(spark, tmp_path):
    """One absurd price or pack size costs its own card, not the job."""
    cards = [_card("Gold", "1 kg", "₹99999999999"), _card("Noise", "1 kg", "₹" + "9" * 25), _card("Dust", "0.000001 g", "₹" + "9" * 18),
             _card("Heavy", "9" * 30 + " kg", "₹5"), _card("Air", "0 g", "₹5"), _card("Rice", "1 kg", "₹7", "₹" + "8" * 40)]
    _write_pages(spark, str(tmp_path), [(1, "/u", dt.datetime(2024, 1, 1), _page("t", cards)), (2, "/v", dt.datetime(2024, 1, 2), _page("t", cards[1:3]))])
    assert {r["name"]: (r["price_per_kg"], r["mrp_per_kg"]) for r in P.product_prices(spark, str(tmp_path)).collect()} == {"Gold": (99999999999, 0), "Rice": (7, 0)}
    assert [(r["usable"], r["status"]) for r in P.page_summary(spark, str(tmp_path)).orderBy("page_id").collect()] == [(2, "ok"), (0, "no_usable")]
