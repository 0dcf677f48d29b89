"""Log probability of whole documents under a recurrent language model learnt from the corpus.

Every word of the training documents is counted.  The most frequent words are the recurrent
model's vocabulary; a rarer word costs the model's probability of a rare word times the word's
share among rare ones.  The model is trained on all training documents: each task trains a copy
on its own documents, and the copies are averaged by the words they have read.  Counts of very
frequent words are broadcast, at most ``PLACED_WORDS`` of them, and all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.gru import VOCABULARY, Trainer, Weights, first_weights, log_probabilities
from tallyspark.llm.words import NOT_SPACE, Words, text_blocks
from tallyspark.session import checkpoint_dir, ship_package
from tallyspark.sources.tables import read

#: One document in so many is held out from training.
HELD_OUT_ONE_IN = 10
#: Words whose counts every task knows.
PLACED_WORDS = 400_000
#: Words that the model reads at once, side by side.
WORDS_AT_ONCE = 2_500_000
#: Stands for the end of a text among word hashes.
END = np.uint64(0)
_PART = 4096


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_ONE_IN == 0, F.lit(True))


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first row, word hashes with an end after each text, first token of each text)."""
    hashes, counts, start = [], [], 0
    for row, offsets, data in text_blocks(column):
        words = Words(offsets, data, NOT_SPACE)
        with_ends = np.full(len(words) + len(words.counts), END)
        with_ends[np.arange(len(words)) + np.repeat(np.arange(len(words.counts)), words.counts)] = words.hashes() | np.uint64(1)
        hashes.append(with_ends)
        counts.append(words.counts + 1)
        if sum(map(len, hashes)) >= WORDS_AT_ONCE:
            yield start, np.concatenate(hashes), np.concatenate(([0], np.cumsum(np.concatenate(counts))))
            hashes, counts, start = [], [], row + len(words.counts)
    if hashes:
        yield start, np.concatenate(hashes), np.concatenate(([0], np.cumsum(np.concatenate(counts))))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, hashes, _ in _tokens(batch.column("text")):
            words, n = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def most_frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Words and counts, falling, of all words from some count on, so that there are at most ``most``.

    The least count is read off a table of counts by size class, so no task sorts all words.
    """
    size = F.floor(F.log2("n") * 16)
    least, words = None, 0
    for row in counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("size")).collect():
        words += row.words
        if words > most:
            break
        least = row["size"]
    top = counts.where(F.lit(False) if least is None else size >= least).toArrow()
    word, n = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.lexsort((word, -n))
    return word[order], n[order]


class Vocabulary:
    """Counts of the frequent words, and the model's id of each."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, tokens: int, distinct: int):
        """``words`` come with falling counts; ``tokens`` and ``distinct`` are those of all words."""
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.ids = np.minimum(order, VOCABULARY).astype(np.int32)
        self.frequent = counts[:VOCABULARY]
        self.tokens, self.distinct = tokens, distinct
        self.rare_tokens, self.rare_distinct = tokens - int(self.frequent.sum()), max(distinct - VOCABULARY, 0)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The model's ids and the counts; 0 where a word isn't among the frequent ones."""
        if not len(self.words):
            return np.full(len(hashes), VOCABULARY, np.int32), np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        there = self.words[at] == hashes
        return np.where(there, self.ids[at], np.int32(VOCABULARY)), np.where(there, self.counts[at], 0)

    @property
    def end_id(self) -> int:
        return int(self.look_up(np.array([END]))[0][0])


def _train(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Train a copy of the weights on a partition; gives them out in parts, with the words read."""
    vocabulary, weights = shared.value
    trainer, read_words = Trainer(weights), 0
    for batch in batches:
        for _, hashes, first in _tokens(batch.column("text")):
            trainer.learn(vocabulary.look_up(hashes)[0], first, vocabulary.end_id)
            read_words += len(hashes)
    if read_words:
        flat = np.concatenate([a.ravel() for a in trainer.weights.arrays()]).astype(float)
        parts = [flat[k:k + _PART] for k in range(0, len(flat), _PART)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts))), pa.array([float(read_words)] * len(parts)), pa.array(parts)], ["part", "words", "values"])


def train(docs: DataFrame, vocabulary: Vocabulary) -> Weights:
    """One pass over all documents of ``text``, a copy of the model per task, averaged at the end."""
    start = first_weights(vocabulary.frequent, vocabulary.rare_tokens)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, start))
    copies = docs.select("text").mapInArrow(lambda batches: _train(batches, shared), "part long, words double, values array<double>")
    mean = copies.groupBy("part").agg(Summarizer.mean(array_to_vector("values"), F.col("words")).alias("mean"))
    parts = [row[0] for row in mean.orderBy("part").select(vector_to_array("mean")).collect()]
    if not parts:
        return start
    flat, arrays = np.concatenate([np.array(p, dtype=np.float32) for p in parts]), []
    for array in start.arrays():
        arrays.append(flat[:array.size].reshape(array.shape))
        flat = flat[array.size:]
    return Weights(*arrays)


def _score(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Scores of whole texts as if words without a known count had none, and the list of these words."""
    vocabulary, weights = shared.value
    among_all = np.log10(vocabulary.tokens + 0.1 * (vocabulary.distinct + 1))
    among_rare = np.log10(vocabulary.rare_tokens + 0.1 * (vocabulary.rare_distinct + 1))
    for batch in batches:
        for row, hashes, first in _tokens(batch.column("text")):
            ids, counts = vocabulary.look_up(hashes)
            share = np.log10(counts + 0.1)
            model = log_probabilities(weights, ids, first, vocabulary.end_id) / np.log(10) + np.where(ids == VOCABULARY, share - among_rare, 0)
            open_ = counts == 0
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(open_)))[first].astype(np.int32)), pa.array(hashes[open_].view(np.int64)))
            per_text = lambda values: pa.array(np.add.reduceat(values, first[:-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(first) - 1), pa.array(np.diff(first)), per_text((~open_).astype(np.int64)), per_text(share - among_all), per_text(model), lists],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "open"])


def document_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole document; returns one row per document.

    Columns: doc_id, held_out, n_tokens (words and the end), n_known (those seen in training),
    train_tokens, base_score (log10 probability by smoothed word counts) and score (by the
    recurrent model).  NULL counts as empty text, which is the end alone; a NULL doc_id counts as
    held out, and repeated rows get equal scores.  Without training documents every word is rare.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    training = texts.where(~held_out(F.col("doc_id"))).select("text")
    counts = training.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint(eager=True)
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    vocabulary = Vocabulary(*most_frequent(counts, PLACED_WORDS), tokens, distinct)
    shared = spark.sparkContext.broadcast((vocabulary, train(training, vocabulary)))
    scored = (texts.mapInArrow(lambda batches: _score(batches, shared),
                               f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double, open array<long>")
              .checkpoint(eager=True).withColumn("row", F.monotonically_increasing_id()))
    # A word without a count was scored as log10(0.1) = -1; add what its count makes of it.
    found = (scored.select("row", F.explode("open").alias("word")).join(counts, "word").groupBy("row")
             .agg(F.count(F.lit(1)).alias("known"), F.sum(F.log10(F.col("n") + 0.1) + 1).alias("more")))
    known, more = F.coalesce("known", F.lit(0)), F.coalesce("more", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", (F.col("n_known") + known).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of the whole ``documents`` table."""
    return document_scores(read(spark, tables, "documents", "doc_id", "text"))
