"""Classifiers, language model, packing, page text, quotations and the vectorised helpers, on small made-up rows."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest

from tallyspark.llm import gru, labelled, language_model, packing, page_text, quality, quotations, toxicity
from tallyspark.llm.boosting import fit
from tallyspark.llm.words import LETTER_OR_DIGIT, NOT_SPACE, Words, text_blocks


@pytest.mark.parametrize(("kinds", "pattern"), [(NOT_SPACE, r"[^\x20\x09-\x0D]+"), (LETTER_OR_DIGIT, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_words_match_the_pattern(kinds, pattern):
    texts = ["Ab  c,é d", None, "", "  ", "x", "AB c", " a\x0bb\xa0c ", "ü" * 50] * 3
    seen, by_hash = [], {}
    for _, offsets, data in text_blocks(pa.array(texts), 40):
        words = Words(offsets, data, kinds)
        spelled = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)]
        seen += [spelled[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        for word, key in zip(spelled, words.hashes().tolist()):
            assert by_hash.setdefault(key, word) == word
    assert seen == [re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]


def test_trees_learn_a_rule_that_no_single_feature_shows():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    trees = fit(x[:3000], y[:3000])
    assert ((trees.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert np.allclose(fit(x[:0], y[:0]).probability(x[:5]), 0.5)


def test_calibration_rises_and_keeps_the_mean():
    score, label = np.arange(8.0), np.array([0, 0, 1, 0, 1, 0, 1, 1.0])
    knots, shares = toxicity.rising_steps(score, label)
    fitted = np.interp(score, knots, shares)
    assert (np.diff(fitted) >= 0).all() and math.isclose(fitted.mean(), label.mean())


def _corpus(spark):
    """Texts that are toxic if they insult the reader, and bad if they are all signs."""
    fill = "we went to the market and bought some bread for the evening meal".split()
    rows = []
    for k in range(600):
        rest = " ".join(fill[(k + j) % len(fill)] for j in range(12))
        text = f"you {('fool', 'dunce')[k % 2]} {rest}" if k % 4 == 0 else f"$$ ## %% {k} || !!" if k % 4 == 1 else rest
        rows.append((k, text, int(k % 4 == 0), int(k % 4 != 1)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, "no id"), (601, None), (602, "")], "doc_id long, text string")
    return docs, spark.createDataFrame([(r[0], r[2], r[3]) for r in rows], "doc_id long, toxic int, quality int")


def test_classifiers_on_held_out_documents(spark):
    docs, labels = _corpus(spark)
    known = {r.doc_id: r for r in labels.collect()}
    toxic = toxicity.toxicity_scores(docs, toxicity.train(docs, labels)).collect()
    good = quality.quality_scores(docs, quality.train(docs, labels)).collect()
    assert len(toxic) == len(good) == 603
    for rows, label in ((toxic, "toxic"), (good, "quality")):
        checked = [r for r in rows if r.held_out and r.doc_id in known]
        assert len(checked) > 60 and all(r.predicted == known[r.doc_id][label] for r in checked)
        assert all(0 <= r.score <= 1 for r in rows)
    model = toxicity.train(docs, labels.limit(0))
    assert {r.score for r in toxicity.toxicity_scores(docs, model).collect()} == {0.0}
    assert toxicity.without_toxic(docs, model).count() == 603
    assert labelled.training_rows(docs, labels, "toxic", "doc_id", "text", 50).count() == 50


def test_recurrent_model_learns_order_and_sums_to_one():
    """Words that take turns are far likelier in their order than by frequency."""
    ids = np.tile(np.array([1, 2, 3, 0], dtype=np.int32), 4000)
    first = np.arange(0, len(ids) + 1, 40)
    start = gru.first_weights(np.full(4, 4000.0), 0.0)
    trainer = gru.Trainer(start)
    for _ in range(8):
        trainer.learn(ids, first, 0)
    before, after = (gru.log_probabilities(w, ids, first, 0).mean() for w in (start, trainer.weights))
    assert before < -1.3 and after > -0.5
    every = np.arange(gru.VOCABULARY + 1, dtype=np.int32)
    alone = gru.log_probabilities(trainer.weights, every, np.arange(len(every) + 1), 0)
    assert math.isclose(np.exp(alone).sum(), 1, rel_tol=1e-3)


def test_gradients_match_differences():
    ids = np.random.default_rng(3).integers(0, 9, 16).astype(np.int32)
    weights = gru.first_weights(np.ones(9), 1.0)
    loss = lambda: -gru.log_probabilities(weights, ids, np.array([0, 13, 16]), 0).sum()
    before, now = np.concatenate(([0], ids[:12], [0], ids[13:15]))[:, None], ids[:, None]
    begins, inside = np.isin(np.arange(16), (0, 13))[:, None], np.ones((16, 1), bool)
    _, steps = gru._gradients(weights, before, now, begins, inside, np.zeros((1, gru.UNITS), np.float32))
    for array, step in list(zip(weights.arrays(), steps))[1:5]:
        at = np.unravel_index(np.abs(step).argmax(), step.shape)
        kept, array[at] = array[at], array[at] + 0.01
        up = loss()
        array[at] = kept - 0.01
        slope, array[at] = (up - loss()) / 0.02, kept
        assert math.isclose(slope, step[at] * gru.WINDOW * gru.LANES, rel_tol=0.03)


def test_document_scores_by_word_counts(spark):
    texts = [(k, "a b c" if k % 3 else f"a Rare{k}") for k in range(60)] + [(100, None), (101, ""), (None, "b"), (7, "a b c")]
    rows = language_model.document_scores(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    held = {r.doc_id: r.held_out for r in rows}
    tokens = [w for i, t in texts if not held[i] for w in [*(t or "").lower().split(), None]]
    share = lambda w: math.log10((tokens.count(w) + 0.1) / (len(tokens) + 0.1 * (len(set(tokens)) + 1)))
    want = {i: sum(map(share, [*(t or "").lower().split(), None])) for i, t in texts}
    assert len(rows) == len(texts) and all(math.isclose(r.base_score, want[r.doc_id]) and r.score < 0 for r in rows)
    assert {r.n_tokens for r in rows} == {1, 2, 3, 4} and rows[0].train_tokens == len(tokens)
    assert language_model.document_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bounds_and_best_fit():
    assert packing.fewest_bins(np.array([6, 6, 6, 5, 5]), 10) == 4  # three above half, and two that share
    lengths = np.random.default_rng(5).integers(1, 101, 3000)
    bins, offsets, free = packing.best_fit_decreasing(lengths, 100)
    assert (np.bincount(bins, lengths) + free == 100).all() and packing.fewest_bins(lengths, 100) <= len(free) <= 1.02 * packing.fewest_bins(lengths, 100)
    assert packing.fewest_bins(np.zeros(0, int), 10) == 0


def test_packed_documents_come_back_whole(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    texts = [(1, "Hello there, it's 9!"), (2, None), (3, ""), (4, "long text. " * 400), (4, "long text. " * 400), (None, "ÉTÉ <|endoftext|> x́ \x1c.")]
    rows = packing.pack_documents(spark.createDataFrame(texts, "doc_id long, text string").repartition(3), path, capacity=64).collect()
    tokenizer = Tokenizer.from_file(path)
    want = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in texts)
    assert sum(r.length for r in rows) == want
    sequences = {}
    for row in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(row.sequence_id, 0) == row.offset
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 64 and len(sequences) == -(-want // 64)


def test_pieces_equal_the_plain_tokenizer(data_root, monkeypatch):
    """Ids of whole documents and of odd texts, whatever is remembered and however long a stretch is."""
    import pyarrow.parquet as pq
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    texts = [t or "" for t in pq.read_table(f"{data_root}/sf0.001/documents.parquet", columns=["text"])["text"].to_pylist()]
    texts += ["", " ", "a\n\nb ", "ÉTÉ, <|endoftext|> x́ \x1c.", "y" * 3000, "end. End, END", "two  spaces\tand a tab"]
    plain = Tokenizer.from_file(path)
    want = [np.array(plain.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    definition = open(path, encoding="utf-8").read()
    for stretch, remembered in ((1_000_000, 800_000), (500, 100)):
        monkeypatch.setattr(packing, "STRETCH_CHARS", stretch)
        monkeypatch.setattr(packing, "REMEMBERED_WORDS", remembered)
        assert list(map(packing.WordEncoder(definition).encode, texts)) == want


def test_worse_exchange_is_undone(spark, monkeypatch):
    """Where dealing documents out anew needs more sequences, the packing before it stays."""
    whole = packing.best_fit_decreasing
    one_each = lambda lengths, capacity: (np.arange(len(lengths)), np.zeros(len(lengths), dtype=np.int64), capacity - lengths)
    pack = packing._pack
    monkeypatch.setattr(packing, "_pack", lambda batches, capacity, turn: _pack_with(pack, whole if turn == 0 else one_each, batches, capacity, turn))
    pieces = spark.range(60).selectExpr("id AS doc_id", "30 + id % 40 AS length").repartition(3)
    rows = packing.pack(pieces, capacity=100).collect()
    monkeypatch.undo()
    assert sorted(r.doc_id for r in rows) == list(range(60))
    assert len({r.sequence_id for r in rows}) < 45


def _pack_with(pack, method, batches, capacity, turn):
    packing.best_fit_decreasing = method
    return pack(batches, capacity, turn)


PAGE = """<head><title>no</title></head><body><h1>A  head</h1>one<br>two <b>bold</b> &amp; more<p>first<p>second<div hidden>no</div>
<ul><li>a<li>b<ol start=3><li>x<li>y</ol><li>c</ul><table><tr><th>Name<th>Sum<tr><td>Apples<td>3<tr><td>Fig<td>12</table><pre>  as
   is</pre><span style="display: none">no</span>end"""


def test_page_text(spark):
    want = ["A head", "", "one", "two bold & more", "", "first", "", "second", "", "- a", "- b", "  3. x", "  4. y", "- c", "",
            "Name    Sum", "Apples  3", "Fig     12", "", "  as", "   is", "", "end"]
    assert page_text.visible_text(PAGE).split("\n") == want
    assert page_text.visible_text("<div>" * 20000 + "deep").strip() == "deep"
    pages = spark.createDataFrame([(1, "<p>x"), (1, "<p>x"), (2, None), (None, "")], "page_id long, html string")
    assert sorted((str(r.page_id), r.text) for r in page_text.page_texts(pages).collect()) == [("1", "x"), ("1", "x"), ("2", ""), ("None", "")]


@pytest.mark.parametrize(("html", "want"), [
    ("<head><title>T</title><meta name=a><h1>Hello</h1><p>one", ["Hello", "", "one"]),
    ("<head>\n<style>p {}</style>\nplain <b>text</b>", ["plain text"]),
    ("<head><title>T</title></head>after", ["after"]),
    ("Size <select><option>small<option selected>large</select> note <textarea>my\n  words</textarea>", ["Size", "small", "large", "note", "my", "  words"]),
    ("<svg><title>no</title><defs><text>no</text></defs><text>North</text><text>South</text></svg><i aria-hidden=true>seen</i>", ["North", "South", "seen"]),
])
def test_page_text_keeps_all_that_is_painted(html, want):
    assert page_text.visible_text(html).split("\n") == want


def test_reply_order(spark):
    """Made-up mail: two threads, a nested quotation with other line breaks, and messages that quote nothing."""
    mail = [(1, 0, "Shall we meet? Monday is fine."), (1, 1, "Other matter entirely."), (1, 2, "> shall we\n> MEET?\nYes, gladly."),
            (1, 3, ">> Shall we meet?\n> Yes, gladly.\nGood. See you."), (1, 4, "> Other matter entirely.\nWhat of it?"), (1, 5, "> never said\nHm."),
            (None, 0, "> Shall we meet?\nlost"), (2, None, None), (2, 0, "Good. See you.")]
    rows = quotations.reply_order(spark.createDataFrame(mail, "conv_id long, turn long, text string").selectExpr("*", "'user' role")).collect()
    assert len(rows) == len(mail)
    one = sorted((r for r in rows if r.conv_id == 1), key=lambda r: r.position)
    assert [(r.turn, r.reply_to, r.thread, r.depth) for r in one] == [(0, None, 0, 0), (2, 0, 0, 1), (3, 2, 0, 2), (1, None, 1, 0), (4, 1, 1, 1), (5, None, 5, 0)]
    assert one[2].text == "Good. See you." and all(r.reply_to is None for r in rows if r.conv_id != 1)


def test_replies_to_repeated_messages(spark):
    """Made-up mail in which two turns say the same: the latest is answered, unless what it quotes tells otherwise."""
    mail = [(0, "Here is the plan."), (1, "> Here is the plan.\nThanks."), (2, "And the budget."), (3, "> And the budget.\nThanks."),
            (4, "> Thanks.\nWelcome."), (5, ">> Here is the plan.\n> Thanks.\nAny time."), (6, "One. Two."), (7, "Two."), (8, "One."), (9, "> One. Two.\nThree.")]
    rows = quotations.reply_order(spark.createDataFrame(mail, "turn long, text string").selectExpr("1 conv_id", "*", "'user' role")).collect()
    assert {r.turn: r.reply_to for r in rows} == {0: None, 1: 0, 2: None, 3: 2, 4: 3, 5: 1, 6: None, 7: None, 8: None, 9: 6}


def test_very_long_quotation_marks(spark):
    """Made-up mail with thousands of quotation marks before a line."""
    mail = [(1, "Hello there, old friend."), (2, "> Hello there, old friend.\nHi."), (3, "> " * 20000 + "deep\nYes.")]
    rows = quotations.reply_order(spark.createDataFrame(mail, "turn long, text string").selectExpr("1 conv_id", "*", "'user' role")).collect()
    assert {r.turn: (r.reply_to, r.text) for r in rows} == {1: (None, "Hello there, old friend."), 2: (1, "Hi."), 3: (None, "Yes.")}


def test_toxicity_features_do_not_depend_on_neighbours():
    # Made-up texts that begin or end with signs and letters which would mean something if they ran on.
    texts = ["so bad", "-dash", "a", "aah", "", "a", "a", "stop.", "d*mn you", None, "*", "xx", "x", "you fool!!", "ll"]
    lists = tuple(np.sort(words_of(t)) for t in ("fool", "fool bad"))
    together = toxicity.features(pa.array(texts), lists)
    assert np.array_equal(together, np.concatenate([toxicity.features(pa.array([t], pa.string()), lists) for t in texts]))


def words_of(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return Words(np.array([0, len(data)]), data, LETTER_OR_DIGIT).hashes()
