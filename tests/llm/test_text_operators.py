"""Corpus operators against plain re-implementations, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import decontaminate, exact_dedup, near_dedup, private_data

WORDS = "the quick brown fox jumps over a lazy dog while seven wise owls watch from an old oak tree near the river".split()
LONG = " ".join(f"{w}{k}" for k in range(900) for w in WORDS[:7])

#: Made-up texts: copies, near copies, empty, without words, long, and with letters beyond ASCII.
TEXTS = [
    (1, " ".join(WORDS)), (2, "  ".join(WORDS)), (3, " ".join(WORDS).upper()), (4, None), (5, ""), (6, " \n\t "), (7, LONG), (8, LONG),
    (9, LONG + " end"), (10, "word"), (11, "Été à la plage, übermäßig schön."), (12, "one two three"), (13, "one two three"),
    (14, " ".join(WORDS * 3 + ["x"])), (15, " ".join(WORDS * 3 + ["y"])), (None, "no id"), (12, "one two three"),
]


@pytest.fixture(scope="module")
def docs(spark):
    frame = spark.createDataFrame(TEXTS, "doc_id long, text string")
    return frame.withColumns({"row": F.lit(1), "name": F.lit("x"), "text_key": F.lit(None).cast("string"), "set": F.lit(0)}).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(docs, empty):
    rows = exact_dedup.exact_duplicates(docs, block_chars=64).collect()
    same = lambda text: re.sub(r"[ \t-\r]+", " ", text or "")
    groups = {}
    for doc_id, text in TEXTS:
        groups.setdefault(same(text), []).append(doc_id)
    by_digest = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = by_digest[row.text_sha256]
        assert row.doc_id in ids and row.group_size == len(ids)
        assert row.keep_id == min((i for i in ids if i is not None), default=None)
    assert sum(row.kept for row in rows) == len(groups)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    return {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, min(len(words), 1)))}


def test_near_duplicates(docs, empty):
    sets = {(doc_id, text): _shingles(text, 4) for doc_id, text in TEXTS if doc_id is not None}
    component = {key: key[0] for key in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    rows = near_dedup.near_duplicates(docs, shingle_words=4).collect()
    assert len(rows) == len(TEXTS)
    want = {(doc_id, len(sets[doc_id, text]), component[doc_id, text]) for doc_id, text in sets} | {(None, 1, None)}
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows if r.doc_id is not None)
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_find_links_beside_the_hub(spark):
    """A chain of texts, each like the next only, is one group."""
    base = [f"w{k}" for k in range(400)]
    chain = [(k, " ".join(base[k * 30:k * 30 + 300])) for k in range(4)]
    apart = [(10, " ".join(base[200:400][::-1]))]
    rows = near_dedup.near_duplicates(spark.createDataFrame(chain + apart, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 0, 2: 0, 3: 0, 10: 10}


@pytest.mark.parametrize("chars", [1_000_000, 10])
def test_contamination(spark, docs, empty, chars):
    items = [(1, " ".join(WORDS[2:18])), (2, "One, two!"), (3, None), (4, "..."), (5, "plage"), (6, "été à la"), (7, " ".join(WORDS[2:18]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    want = []
    for doc_id, text in TEXTS:
        words, hit, found = word(text), set(), set()
        for item, item_text in items:
            own = word(item_text)
            size = min(13, len(own))
            for start in range(len(own) - size + 1 if own else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == own[start:start + size]:
                        hit |= set(range(at, at + size))
                        found.add(str(item))
        want.append((str(doc_id), len(words), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(words)))
    rows = decontaminate.contamination(docs, benchmark, pattern_chars=chars).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in rows) == sorted(want)
    assert decontaminate.contamination(empty, benchmark).count() == 0
    assert not any(r.contaminated for r in decontaminate.contamination(docs, benchmark.limit(0)).collect())


# Made-up addresses and numbers.
ENTITIES = [
    ("mail a.b@c.example.com, x@y and @z.de or p@q@r.st", ["email:5:22", "email:43:49"]),
    ("from 10.0.0.255 to 1.2.3.256 or 1.2.3.4.5", ["ip:5:15", "ip:32:39"]),
    ("card 4111 1111 1111 1111 not 4111 1111 1111 1112", ["card:5:24"]),
    ("call +1 (555) 010-9999. or +12 34", ["phone:5:22"]),
]


@pytest.mark.parametrize(("text", "want"), ENTITIES)
def test_entities(text, want):
    assert [f"{kind}:{a}:{b}" for kind, a, b in private_data.find_entities(text)] == want


def test_revealing_terms_and_sanitised_text(spark, empty):
    """A rare name that keeps company with one address is found, wherever it stands; common words are not."""
    filler = [(k, f"the weather of day {k} is fine and the report is long") for k in range(200)]
    told = [(1000 + k, f"{w} Zanzibert writes from z@mail.example.com and the {w} answer is fine") for k, w in enumerate(("today", "often", "never"))]
    lone = [(2000, "Ask Zanzibert about it."), (2001, None), (2001, None)]
    docs = spark.createDataFrame(filler + told + lone, "doc_id long, text string")
    found = {r.doc_id: r for r in private_data.personal_data(docs).collect()}
    terms = [(t["start"], t["end"]) for t in found[2000].terms]
    assert (4, 13) in terms and not found[5].terms and len(found[1000].entities) == 1
    texts = {r.doc_id: r.text for r in private_data.sanitised(docs).collect()}
    assert "Zanzibert" not in " ".join(texts.values()) and "[email]" in texts[1001] and texts[2001] == "" and texts[5] == filler[5][1]
    assert private_data.personal_data(empty).count() == 0


def test_terms_of_a_repeated_signature_are_found(spark):
    """Made-up letters: one unchanged signature, its name far before the address, under different texts; copies alone show nothing."""
    sign = "Quillonia Marsh, head of the sales office, Example Trading, 12 Long Street, third floor, q@mail.example.com"
    filler = [(k, f"the head of the sales office on the third floor of 12 long street at example trading saw day {k}") for k in range(300)]
    letters = [(1000 + k, f"Letter about {w}. {sign}") for k, w in enumerate(("rain", "snow", "wind"))]
    copies = [(2000 + k, "Obertus asks for c@mail.example.com") for k in range(3)]
    docs = spark.createDataFrame(filler + letters + copies, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in private_data.sanitised(docs).collect()}
    assert not any("Quillonia" in texts[k] or "sales office" not in texts[k] for k in (1000, 1001, 1002))
    assert texts[5] == filler[5][1] and texts[2000] == "Obertus asks for [email]"
