"""Source audit, source mixing and embedding whitening against plain re-implementations."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import divergence, mixing, whitening

#: Made-up documents of a few sources: shared and own words, letters beyond ASCII, and odd rows.
DOCS = [
    *[(k, f"The river {w} and the Owl, river-{w}!", "en", f"s{k % 5}") for k, w in enumerate("oak elm ash oak fir oak elm bay elm ash oak".split())],
    (20, None, "en", "s0"), (21, "", None, None), (22, "123 456", "xx", "digits"), (23, "Été été ÉTÉ river", "fr", "s1"),
    (24, "été plage", "fr", None), (25, "été  plage", "fr", "s2"), (26, "plage", "fr", "s2"), (26, "plage", "fr", "s2"), (None, "the the the", "en", ""),
]


def _rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def _audit(docs, top=200):
    """The source audit as plain loops over all pairs and terms."""
    uses, known = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang or "", source or ""].update(terms)
        known[lang or ""].update(set(terms))
    vocabulary = {lang: [t for t, n in seen.items() if n >= 3] for lang, seen in known.items()}
    share = lambda counts, lang: {t: 1 + 10**9 * (counts[t] + 1) // (sum(counts[x] for x in vocabulary[lang]) + len(vocabulary[lang]))
                                  for t in vocabulary[lang]}
    shares = {group: share(counts, group[0]) for group, counts in uses.items()}
    out = []
    for (lang, source), own in shares.items():
        gap = lambda other, terms: sum((own[t] - other[t])**2 // other[t] for t in terms)
        pairs = [(b, gap(other, own)) for (a, b), other in shares.items() if a == lang and b != source]
        usual = share(sum((c for (a, _), c in uses.items() if a == lang), Counter()), lang)
        terms = [(t, gap(usual, [t])) for t in own if uses[lang, source][t] and own[t] > usual[t]]
        for part, found in (("pair", pairs), ("term", terms)):
            found.sort(key=lambda x: (-x[1], x[0].encode()))
            out += [(lang, source, part, item, value, k) for k, (item, value) in enumerate(found, 1) if part == "pair" or k <= top]
    return sorted(out, key=str)


@pytest.mark.parametrize(("block", "bundle"), [(1 << 16, 16), (2, 2)])
def test_source_divergence(spark, monkeypatch, block, bundle):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    monkeypatch.setattr(divergence, "BUNDLE_GROUPS", bundle)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, lang string, source string").withColumns(
        {"term": F.lit(1), "value": F.lit("x"), "size": F.lit(None).cast("int")}).repartition(3)
    assert _rows(divergence.source_divergence(docs)) == _audit(DOCS)


def test_top_terms_and_no_documents(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, lang string, source string")
    assert _rows(divergence.source_divergence(docs, top_terms=1)) == _audit(DOCS, 1)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_terms_counted_in_pieces(monkeypatch):
    batch = pa.RecordBatch.from_pydict({"text": [d[1] or "" for d in DOCS] * 2, "lang": ["x"] * 2 * len(DOCS), "source": ["y", "z"] * len(DOCS)})

    def counted():
        sums = Counter()
        for part in divergence._count_terms(iter([batch])):
            for row in part.to_pylist():
                sums[row["source"], row["term"], "uses"] += row["uses"]
                sums[row["source"], row["term"], "docs"] += row["docs"]
        return sums

    whole = counted()
    monkeypatch.setattr(divergence, "_PIECE_BYTES", 3)
    monkeypatch.setattr(divergence, "_HELD_TERMS", 5)
    assert counted() == whole and whole["y", "the", "docs"] + whole["z", "the", "docs"] == 24


def _fair_shares(sizes, weights=(5, 2, 1), most=3):
    """Targets by sharing again and again what is above a limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and free:
        part, left = left / sum(weight[s] for s in free), 0.0
        for s in sorted(free, key=str):
            target[s] += part * weight[s]
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                free.discard(s)
    return target


def test_mixing(spark):
    # Made-up documents: sources of very different size, one without words, odd white space and one long text.
    rows = [(k, "w x \t\x0b" * (k % 9), f"s{k % 3}") for k in range(300)] + [(300 + k, " a b c", "t") for k in range(4)]
    rows += [(400, None, "none"), (401, "", "none"), (402, "one two", None), (403, " ".join("ab" * 3000), None), (404, "x", "T"), (404, "x", "T"), (None, "y", "T")]
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = _fair_shares(sizes)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"target": F.lit("x"), "_pos": F.lit(1), "copies": F.lit(0)})
    drawn = mixing.draw_copies(mixing.document_sizes(docs.repartition(3)))
    got = drawn.collect()
    assert len(got) == len(rows)
    taken, longest = Counter(), Counter()
    for row in got:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(targets[row.source])
        rate = row.target / max(row.source_size, 1)
        assert int(rate) <= row.copies <= min(3, int(rate) + 1)
        taken[row.source] += row.copies * row.size
        longest[row.source] = max(longest[row.source], row.size)
    assert all(abs(taken[s] - targets[s]) <= longest[s] for s in sizes)
    assert _rows(mixing.draw_copies(mixing.document_sizes(docs.repartition(7)))) == _rows(drawn)
    assert mixing.reading_list(docs).count() == sum(row.copies for row in got)
    assert mixing.draw_copies(mixing.document_sizes(docs.limit(0))).count() == 0


@pytest.mark.parametrize("block", [1, 8, 50])
def test_bidiagonalisation(block):
    random = np.random.default_rng(1)
    even = random.standard_normal((200, 40))
    for x in (even, even * np.geomspace(1, 1e-4, 40), random.standard_normal((200, 3)) @ even[:3], np.eye(60)[:, :40], np.zeros((9, 40))):
        axes, values = whitening.bidiagonalise(lambda p: ((x @ p).T @ (x @ p), x.T @ (x @ p)), 40, 16, block)
        want = np.linalg.svd(x)[1][:16]
        assert np.allclose(values[:9], want[:9], atol=1e-7 * max(want[0], 1e-9))
        assert np.allclose(axes.T @ axes, np.eye(16)) and np.allclose(np.linalg.norm(x @ axes, axis=0), values, atol=1e-7 * max(want[0], 1e-9))


def test_whitening(spark, tmp_path):
    random = np.random.default_rng(2)
    vectors = [list(map(float, v)) for v in random.standard_normal((60, 5)) * (3, 2, 1, 0.5, 0)]
    odd = [None, [], [1.0] * 4, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4, [1e30] * 5]
    rows = list(enumerate(vectors + vectors[:1] * 40 + odd))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({"x": F.lit("x"), "n": F.lit(0)}).repartition(3)
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").collect()
    x = np.floor(np.array(vectors) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    away = (x * n - sums) / n
    variances, axes = np.linalg.eigh(away.T @ away / n)
    want = np.abs(away @ axes[:, :0:-1] / np.sqrt(variances[:0:-1]))
    assert len(got) == 100 * 4 and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-10
    white = np.array([r.whitened for r in got]).reshape(100, 4)
    assert np.allclose(np.abs(white[:60]), want) and np.allclose(white[60:], white[0])
    assert [r.explained for r in got[:4]] == pytest.approx(list(variances[:0:-1] / variances.sum()))
    assert [r.deviation for r in got[:240:4]] == [int(d) for d in ((x * n - sums) ** 2).sum(axis=1)]
    for path, some in (("empty", frame.limit(0)), ("same", frame.where("vec_id = 0"))):
        some.write.parquet(f"{tmp_path}/{path}/embeddings.parquet")
        assert whitening.whitened_embeddings(spark, f"{tmp_path}/{path}").count() == 0
