"""Every stage of the corpus pipeline on made-up documents, with odd rows and without any."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tallyspark.llm import packing

STAGES = dict(corpus_pipeline.STAGES)
TEXT = " ".join(f"{place} lies {n} miles from the old harbour town" for n, place in enumerate("Aden Bari Cork Dover Essen Fargo Genoa Hull".split()))
QUESTION = "which of these seven rivers flows through more capitals than any other river on earth"

#: Made-up documents: (doc_id, text). Odd ones have no text, no words, no id, or repeat a row.
DOCS = [(1, TEXT), (2, TEXT.replace(" ", "  ")), (3, TEXT + " indeed"), (4, f"Quiz night. {QUESTION}?"), (5, None), (6, ""), (7, "A short note."),
        (8, "Another note, quite unlike it."), (8, "Another note, quite unlike it."), (None, "No id here.")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Table folder whose labelled documents the classifier learns from: insults are toxic."""
    folder = str(tmp_path_factory.mktemp("tables"))
    # Clean and toxic texts alike are short or long, with and without marks, so that only the insults tell them apart.
    clean = ["A short note.", "Trees, and gardens.", "the meeting is about rivers and old harbour towns, as ever", "Note that rain is due. " * 6, "We walk home"]
    toxic = ["You stupid idiot.", "Fool, and idiot.", "you are a stupid idiot and a fool, so shut up, as ever", "Shut up you stupid fool. " * 6, "You idiot fool"]
    rows = [(n, f"{(toxic if n % 4 == 0 else clean)[n // 4 % 5]} {n}") for n in range(100, 700)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(n, 1, int(n % 4 == 0)) for n, _ in rows], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", QUESTION), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").repartition(3)


#: Stage, documents added to the others, and ids that must be gone afterwards.
CASES = [
    ("toxicity", [(9, "you are a stupid idiot, shut up you fool")], {9}),
    ("exact dedup", [], {2}),
    ("near dedup", [], {2, 3}),
    ("decontamination", [], {4}),
]


@pytest.mark.parametrize(("name", "more", "gone"), CASES, ids=[c[0] for c in CASES])
def test_stage_drops_what_it_should_and_nothing_else(spark, tables, name, more, gone):
    docs = _documents(spark, DOCS + more)
    left = STAGES[name](spark, docs, tables)
    assert left.columns == docs.columns
    ids = {r.doc_id for r in left.select("doc_id").collect()}
    kept = {1, 3, 4, 7, 8, None} - gone
    assert kept <= ids and not ids & gone
    assert STAGES[name](spark, docs.limit(0), tables).count() == 0


def test_packing_stage_holds_every_document(spark, tables):
    packed = STAGES["packing"](spark, _documents(spark, DOCS), tables).collect()
    assert sorted(str(r.doc_id) for r in packed if r.piece == 0) == sorted(str(i) for i, _ in DOCS)
    assert os.path.exists(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    assert STAGES["packing"](spark, _documents(spark, DOCS).limit(0), tables).count() == 0
