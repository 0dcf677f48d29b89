"""Toxicity by gradient-boosted trees over dense features, with isotonic calibration.

The word list is learnt: words found in toxic training documents far more often than chance
allows.  Features are the density of listed words, how near they stand to words that address the
reader, capitals, punctuation, and signs of disguised spelling.  The training documents are split
in two halves, each described with the word list of the other, so the trees don't trust words
that were listed by accident; the same halves give the out-of-sample scores for the calibration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.boosting import Trees, fit
from tallyspark.llm.labelled import TRAINING_ROWS, held_out, training_rows
from tallyspark.llm.words import LETTER_OR_DIGIT, Words, small_batches, text_blocks
from tallyspark.session import checkpoint_dir, ship_package
from tallyspark.sources.tables import read

#: A document with this score or more is taken for toxic.
TOXIC = 0.5
#: The share of a listed word's documents that are toxic, its log-likelihood ratio in half of the
#: training documents, and the share of the best word's ratio that the core list takes.
LEAST_TOXIC, LEAST_EVIDENCE, CORE_SHARE = 0.5, 20.0, 0.25
#: Words on a list at most, by evidence.
LISTED_WORDS = 5000

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
                 "tú ti tus vosotros usted ustedes")

#: Digits and signs read as the letters they stand in for.
_PLAIN_SPELLING = np.arange(256, dtype=np.uint8)
for _sign, _letter in zip(b"013457@$", b"oieastas"):
    _PLAIN_SPELLING[_sign] = _letter

WordLists = tuple[np.ndarray, np.ndarray]


def _hashes_of(text: str) -> np.ndarray:
    _, offsets, data = next(text_blocks(pa.array([text])))
    return np.sort(Words(offsets, data, LETTER_OR_DIGIT).hashes())


_SECOND_PERSON = _hashes_of(SECOND_PERSON)


def _listed(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    if not len(words):
        return np.zeros(len(hashes), dtype=bool)
    return words[np.minimum(np.searchsorted(words, hashes), len(words) - 1)] == hashes


def _nearness(hits: np.ndarray, others: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per row, one over the distance in words from a hit to the nearest of the others; 0 without one."""
    out = np.zeros(len(first) - 1)
    if len(hits) and len(others):
        row = np.searchsorted(first, hits, side="right") - 1
        after = np.searchsorted(others, hits)
        for side in (np.minimum(after, len(others) - 1), np.maximum(after - 1, 0)):
            same = (others[side] >= first[row]) & (others[side] < first[row + 1])
            np.maximum.at(out, row[same], 1 / (1 + np.abs(others[side] - hits)[same]))
    return out


def features(column: pa.Array, lists: WordLists) -> np.ndarray:
    """One row of features per text."""
    out = []
    for _, offsets, data in text_blocks(column):
        per_row = lambda flags, first: np.diff(np.concatenate(([0], np.cumsum(flags)))[first])
        words, plain = Words(offsets, data, LETTER_OR_DIGIT), Words(offsets, _PLAIN_SPELLING[data], LETTER_OR_DIGIT)
        hashes, spelled = words.hashes(), plain.hashes()
        n, size = np.maximum(words.counts, 1), np.maximum(np.diff(offsets), 1)
        core, wide = (_listed(hashes, x) for x in lists)
        you = _listed(hashes, _SECOND_PERSON)
        upper, letter = (data >= 65) & (data <= 90), LETTER_OR_DIGIT[data] & ((data < 48) | (data > 57))
        uppers, digits = np.concatenate(([0], np.cumsum(upper))), np.concatenate(([0], np.cumsum((data >= 48) & (data <= 57))))
        long = words.ends - words.starts
        shouted = (uppers[words.ends] - uppers[words.starts] == long) & (long > 1)
        digit = digits[words.ends] - digits[words.starts]
        masked = np.zeros(len(data), dtype=bool)
        masked[1:-1] = np.isin(data[1:-1], list(b"*#@$.-_")) & letter[:-2] & letter[2:]
        stretched = np.zeros(len(data), dtype=bool)
        stretched[2:] = letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
        # Neither looks beyond its own text, so a text's features don't depend on the texts beside it.
        begins = offsets[offsets < len(data)]
        masked[begins] = masked[begins - 1] = False
        stretched[begins] = stretched[np.minimum(begins + 1, len(data) - 1)] = False
        hits, wider = per_row(core, words.first), per_row(wide, words.first)
        disguised = np.maximum(per_row(_listed(spelled, lists[0]), plain.first) - hits, 0)
        out.append(np.column_stack((
            hits, hits / n, wider, wider / n, disguised, disguised / n, _nearness(np.flatnonzero(core), np.flatnonzero(you), words.first),
            per_row(you, words.first) / n, per_row(upper, offsets) / np.maximum(per_row(letter, offsets), 1), per_row(shouted, words.first) / n,
            per_row(data == 33, offsets) / n, per_row(data == 63, offsets) / n, per_row(~letter & (data > 32), offsets) / size,
            per_row((digit > 0) & (digit < long), words.first) / n, per_row(masked, offsets) / n, per_row(stretched, offsets) / n,
            np.log1p(words.counts))))
    return np.concatenate(out) if out else np.zeros((0, 17))


def rising_steps(score: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: the rising curve through (score, label) with the least squared error, as knots."""
    order = np.argsort(score, kind="stable")
    at, inverse = np.unique(score[order], return_inverse=True)
    blocks: list[list[float]] = []  # first score, last score, label sum, rows
    for x, total, rows in zip(at.tolist(), np.bincount(inverse, label[order]).tolist(), np.bincount(inverse).tolist()):
        blocks.append([x, x, total, rows])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]:
            _, last, total, rows = blocks.pop()
            blocks[-1][1:] = last, blocks[-1][2] + total, blocks[-1][3] + rows
    return np.array([x for b in blocks for x in b[:2]]), np.array([b[2] / b[3] for b in blocks for _ in range(2)])


@dataclass
class ToxicityModel:
    lists: WordLists
    trees: Trees
    knots: np.ndarray
    shares: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        return np.interp(self.trees.log_odds(features(column, self.lists)), self.knots, self.shares)


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for _, offsets, data in text_blocks(batch.column("text")):
            words = Words(offsets, data, LETTER_OR_DIGIT)
            hashes = words.hashes().view(np.int64)
            found += [np.unique(hashes[a:b]) for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())]
        yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("half"), pa.array(found, pa.list_(pa.int64()))], ["label", "half", "words"])


def _evidence(toxic: Column, docs: Column, share: float) -> Column:
    """Log-likelihood ratio of a word's toxic documents against the share expected of any word."""
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    ratio = 2 * (part(toxic, docs * share) + part(docs - toxic, docs * (1 - share)))
    return F.when(toxic > docs * max(share, LEAST_TOXIC), ratio).otherwise(0.0)


def _word_lists(sample: DataFrame, share: float) -> dict[bool | None, WordLists]:
    """Core and wide word lists from each half of the sample and, under None, from all of it."""
    words = (sample.mapInArrow(_distinct_words, "label int, half boolean, words array<long>")
             .select("label", "half", F.explode("words").alias("word")).groupBy("word", "half")
             .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("docs")))
    both = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
    lists = {}
    # Evidence grows with the documents, so twice as many must show twice as much for the same list.
    for half, counts, least in ((True, words.where("half"), 1), (False, words.where("NOT half"), 1), (None, both, 2)):
        top = (counts.select("word", _evidence(F.col("toxic"), F.col("docs"), share).alias("evidence"))
               .where(F.col("evidence") >= least * LEAST_EVIDENCE).orderBy(F.desc("evidence"), "word").limit(LISTED_WORDS).toArrow())
        word, evidence = top.column("word").to_numpy().view(np.uint64), top.column("evidence").to_numpy()
        lists[half] = np.sort(word[evidence >= CORE_SHARE * evidence.max(initial=0)]), np.sort(word)
    return lists


def _describe(batches: Iterator[pa.RecordBatch], lists) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        half = batch.column("half").to_numpy(zero_copy_only=False)
        values = np.where(half[:, None], features(batch.column("text"), lists.value[False]), features(batch.column("text"), lists.value[True]))
        yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("half"), pa.array(list(values), pa.list_(pa.float64()))],
                                         ["label", "half", "values"])


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit word lists, trees and calibration on at most ``rows`` labelled documents that aren't held out."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    small_batches(spark)
    sample = training_rows(docs, labels, label, id_col, text_col, rows).checkpoint(eager=True)
    toxic, known = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    lists = _word_lists(sample, (toxic + 0.5) / (known + 1))
    shared = spark.sparkContext.broadcast(lists)
    found = sample.mapInArrow(lambda batches: _describe(batches, shared), "label int, half boolean, values array<double>").toArrow()
    y, half = found.column("label").to_numpy().astype(float), found.column("half").to_numpy()
    x = found.column("values").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(known, -1) if known else np.zeros((0, 1))
    unseen = np.zeros(known)
    for part in (half.astype(bool), ~half.astype(bool)):
        unseen[part] = fit(x[~part], y[~part]).log_odds(x[part])
    knots, shares = rising_steps(unseen, y) if known else (np.zeros(1), np.zeros(1))
    return ToxicityModel(lists[None], fit(x, y), knots, shares)


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(model.value.scores(batch.column("text")))],
                                         ["doc_id", "text_key", "score"])


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1, higher is more toxic), predicted, text_key.

    Only the text is looked at.  NULL counts as empty text, repeated rows get equal scores, and a
    NULL doc_id counts as held out.  Without labels to learn from, all scores are 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()
    scored = (docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("string").alias("text"))
              .mapInArrow(lambda batches: _score(batches, shared), f"doc_id {id_type}, text_key long, score double"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "text_key")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, whose score is below the limit for toxic text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch.column(text_col)) < TOXIC))

    return docs.mapInArrow(clean, docs.schema)


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learnt from ``labels.toxic``."""
    docs = read(spark, tables, "documents", "doc_id", "text")
    return toxicity_scores(docs, train(docs, read(spark, tables, "labels")))
