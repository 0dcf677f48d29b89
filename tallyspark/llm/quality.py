"""Text quality by histogram gradient-boosted trees over document statistics.

Statistics describe form, not words: character classes, word and line lengths, repetition.  The
trees are fitted on a bounded sample of labelled documents and flattened into arrays, and every
document of the corpus is scored with numpy inside the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.boosting import Trees, fit
from tallyspark.llm.labelled import TRAINING_ROWS, held_out, training_rows
from tallyspark.llm.words import NOT_SPACE, Words, shingle_hashes, text_blocks
from tallyspark.session import ship_package
from tallyspark.sources.tables import read

#: A document with this score or more is taken for good text.
GOOD = 0.3

_CLASSES = ("lower", "upper", "digit", "space", "line", "stop", "mark", "bar", "symbol", "beyond", "rest")
_CLASS = np.full(256, _CLASSES.index("symbol"), dtype=np.int64)
for _name, _bytes in (("lower", range(97, 123)), ("upper", range(65, 91)), ("digit", range(48, 58)), ("space", (9, 11, 12, 13, 32)), ("line", (10,)),
                      ("stop", b".,;:'\"()-"), ("mark", b"!?"), ("bar", b"|"), ("beyond", range(192, 256)), ("rest", range(128, 192))):
    _CLASS[list(_bytes)] = _CLASSES.index(_name)


def byte_classes(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """How many bytes of each class a text has."""
    rows, kinds = len(offsets) - 1, len(_CLASSES)
    row = np.repeat(np.arange(rows) * kinds, np.diff(offsets))
    return np.bincount(row + _CLASS[data], minlength=rows * kinds).reshape(rows, kinds).astype(float)


def _distinct_share(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Distinct values per value of each row; 1 for a row without any."""
    return np.array([len(np.unique(hashes[a:b])) / (b - a) if b > a else 1.0 for a, b in zip(first[:-1].tolist(), first[1:].tolist())])


def statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text; texts without words have zero rates."""
    out = []
    for _, offsets, data in text_blocks(column):
        words = Words(offsets, data, NOT_SPACE)
        hashes = words.hashes()
        counts = byte_classes(offsets, data)
        per_byte = counts / np.maximum(np.diff(offsets), 1)[:, None]
        n = np.maximum(words.counts, 1)
        lengths = np.concatenate(([0], np.cumsum(words.ends - words.starts)))
        squares = np.concatenate(([0], np.cumsum((words.ends - words.starts) ** 2)))
        mean = (lengths[words.first[1:]] - lengths[words.first[:-1]]) / n
        spread = np.sqrt(np.maximum((squares[words.first[1:]] - squares[words.first[:-1]]) / n - mean ** 2, 0))
        lone = np.concatenate(([0], np.cumsum(words.ends - words.starts == 1)))
        runs, run_first = shingle_hashes(hashes, words.first, 3)
        letters = counts[:, 0] + counts[:, 1] + counts[:, 9]
        out.append(np.column_stack((
            per_byte, np.log1p(words.counts), mean, spread, (lone[words.first[1:]] - lone[words.first[:-1]]) / n,
            counts[:, 1] / np.maximum(letters, 1), counts[:, 8] / n, counts[:, 7] / n, counts[:, 6] / n, counts[:, 5] / n,
            counts[:, 4] / n, words.counts / (counts[:, 4] + 1), _distinct_share(hashes, words.first), _distinct_share(runs, run_first))))
    return np.concatenate(out) if out else np.zeros((0, len(_CLASSES) + 13))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = statistics(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(values), pa.list_(pa.float64()))], ["label", "values"])


def _score(batches: Iterator[pa.RecordBatch], trees) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(trees.value.probability(statistics(batch.column("text"))))], ["doc_id", "score"])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text", rows: int = TRAINING_ROWS) -> Trees:
    """Fit the trees on at most ``rows`` labelled documents that aren't held out."""
    ship_package(docs.sparkSession)
    sample = training_rows(docs, labels, label, id_col, text_col, rows).select("text", "label")
    found = sample.mapInArrow(_describe, "label int, values array<double>").toArrow()
    x = found.column("values").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return fit(x.reshape(found.num_rows, -1) if found.num_rows else np.zeros((0, 1)), found.column("label").to_numpy().astype(float))


def quality_scores(docs: DataFrame, trees: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1, higher is better) and predicted.

    Only the text is looked at.  NULL counts as empty text, repeated rows get equal scores, and a
    NULL doc_id counts as held out.  Without labels to learn from, all scores are equal.
    """
    model = docs.sparkSession.sparkContext.broadcast(trees)
    id_type = docs.schema[id_col].dataType.simpleString()
    scored = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
              .mapInArrow(lambda batches: _score(batches, model), f"doc_id {id_type}, score double"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learnt from ``labels.quality``."""
    docs = read(spark, tables, "documents", "doc_id", "text")
    return quality_scores(docs, train(docs, read(spark, tables, "labels")))
