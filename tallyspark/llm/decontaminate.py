"""Benchmark decontamination by Wu-Manber multi-pattern search.

Every run of 13 words of a benchmark item is a test string (an item with fewer words is one
string).  Document texts are reduced to lower-case words with one space after each, and searched
for all strings at once: a table tells for the last bytes under a cursor how far it may jump
without passing a match, the few places where it may not jump are looked up by the string's last
and first bytes, and the bytes are then compared in full.  Many cursors move at once, one per
stretch of the text, so the search runs in numpy.

Strings are searched in groups of similar length, because the shortest one limits the jumps.
A benchmark is a stated query set: it is read in blocks of bounded size, each searched for in
all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.words import LETTER_OR_DIGIT, Words, mix, small_batches, text_blocks
from tallyspark.session import ship_package
from tallyspark.sources.tables import read

WINDOW_WORDS = 13
#: Characters of benchmark text searched for at once; more text takes another pass over the documents.
PATTERN_CHARS = 32_000_000
#: Bytes of text that one cursor goes through.
STRETCH = 1024
_TABLE_BITS = 20
_SPACE, _ROW = 32, 1


def normalised(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words with a space after each and a mark before each row; also where each word begins."""
    lengths = words.ends - words.starts
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    begins = np.cumsum(lengths + 1) - lengths - 1 + row + 1
    out = np.full(int(lengths.sum()) + len(words) + len(words.counts), _SPACE, dtype=np.uint8)
    out[np.concatenate(([0], np.cumsum(lengths + 1)))[words.first[:-1]] + np.arange(len(words.counts))] = _ROW
    within = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(begins, lengths) + within] = words.data[np.repeat(words.starts, lengths) + within]
    return out, begins


def _slots(blocks: np.ndarray) -> np.ndarray:
    return (mix(blocks.astype(np.uint64)) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def _view(data: np.ndarray, width: int) -> np.ndarray:
    """The integer made of the ``width`` bytes from each position on."""
    return np.ndarray((max(len(data) - width + 1, 0),), dtype=f"<u{width}", buffer=data, strides=(1,))


class PatternGroup:
    """Shift table and buckets for strings whose lengths differ by less than a factor of two."""

    def __init__(self, patterns: list[bytes]):
        self.reach = min(map(len, patterns))
        self.width = next(w for w in (8, 4, 2, 1) if self.reach >= 2 * w)
        heads = np.frombuffer(b"".join(p[:self.reach] for p in patterns), dtype=np.uint8).reshape(len(patterns), self.reach)
        far = self.reach - self.width
        self.shift = np.full(1 << _TABLE_BITS, far + 1, dtype=np.int32)
        for at in range(far + 1):
            blocks = np.ascontiguousarray(heads[:, at:at + self.width]).view(f"<u{self.width}")[:, 0]
            self.shift[_slots(blocks)] = far - at  # later blocks allow shorter jumps and so overwrite
        first = np.ascontiguousarray(heads[:, :self.width]).view(f"<u{self.width}")[:, 0]
        last = np.ascontiguousarray(heads[:, far:]).view(f"<u{self.width}")[:, 0]
        keys = self._keys(first, last)
        self.known = np.unique(keys)
        self.buckets: dict[int, list[bytes]] = defaultdict(list)
        for key, pattern in zip(keys.tolist(), patterns):
            self.buckets[key].append(pattern)

    @staticmethod
    def _keys(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix(first.astype(np.uint64)) + last.astype(np.uint64)

    def search(self, text: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Yield (position, string) of every occurrence; positions in no particular order."""
        blocks, far = _view(text, self.width), self.reach - self.width
        cursor = np.arange(0, max(len(text) - self.reach + 1, 0), STRETCH)
        stop = np.minimum(cursor + STRETCH, len(text) - self.reach + 1)
        found = []
        while len(cursor):
            jump = self.shift[_slots(blocks[cursor + far])]
            found.append(cursor[jump == 0])
            cursor = cursor + np.maximum(jump, 1)
            going = cursor < stop
            cursor, stop = cursor[going], stop[going]
        at = np.concatenate(found) if found else np.zeros(0, dtype=np.int64)
        keys = self._keys(blocks[at], blocks[at + far])
        near = np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)
        sure = self.known[near] == keys
        for position, key in zip(at[sure].tolist(), keys[sure].tolist()):
            for pattern in self.buckets[key]:
                if text[position:position + len(pattern)].tobytes() == pattern:
                    yield position, pattern


class BenchmarkStrings:
    """The test strings of a block of benchmark items, ready to be searched for."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int = WINDOW_WORDS):
        names, texts = zip(*items) if (items := list(items)) else ((), ())
        self.owners: dict[bytes, set[str]] = defaultdict(set)
        self.lengths: dict[bytes, int] = {}
        for row, offsets, data in text_blocks(pa.array(texts, pa.string())):
            words = Words(offsets, data, LETTER_OR_DIGIT)
            spelled = [words.data[a:b].tobytes() for a, b in zip(words.starts.tolist(), words.ends.tolist())]
            for k in range(len(offsets) - 1):
                own = spelled[words.first[k]:words.first[k + 1]]
                for at in range(max(len(own) - window + 1, min(len(own), 1))):
                    string = b" ".join(own[at:at + window]) + b" "
                    self.owners[string].add(str(names[row + k]))
                    self.lengths[string] = len(own[at:at + window])
        by_length = defaultdict(list)
        for string in self.owners:
            by_length[len(string).bit_length()].append(string)
        self.groups = [PatternGroup(strings) for strings in by_length.values()]


def _scan(batches: Iterator[pa.RecordBatch], strings) -> Iterator[pa.RecordBatch]:
    """Per document: words, hit word ranges and the items with a string in it."""
    known: BenchmarkStrings = strings.value
    for batch in batches:
        for row, offsets, data in text_blocks(batch.column("text")):
            words = Words(offsets, data, LETTER_OR_DIGIT)
            text, begins = normalised(words)
            hits = [[] for _ in range(len(offsets) - 1)]
            items = [set() for _ in hits]
            for group in known.groups:
                for position, string in group.search(text):
                    word = int(np.searchsorted(begins, position))
                    if word < len(begins) and begins[word] == position:  # not inside a longer word
                        doc = int(np.searchsorted(words.first, word, side="right")) - 1
                        start = word - int(words.first[doc])
                        hits[doc].append({"start": start, "stop": start + known.lengths[string]})
                        items[doc] |= known.owners[string]
            part = batch.slice(row, len(hits))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(words.counts.astype(np.int64)),
                 pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                 pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                ["doc_id", "text_key", "n_words", "hits", "items"])


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str, chars: int) -> Iterator[list[tuple]]:
    """The benchmark's rows in lists of at most ``chars`` characters, or of one longer item."""
    block, size = [], 0
    for item, text in benchmark.select(item_col, text_col).toLocalIterator():
        if block and size + len(text or "") > chars:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text or "")
    yield block


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", pattern_chars: int = PATTERN_CHARS) -> DataFrame:
    """Find benchmark text in documents; returns one row per document.

    Columns: doc_id, n_words, n_hit (words inside any occurrence of a test string), items (sorted
    names of the items with one), contaminated (at least one hit, and a twentieth of the words)
    and text_key (xxhash64 of the text).  NULL texts have no words, repeated rows each get their
    own result row, and items without words or an empty benchmark match nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    small_batches(spark)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("string").alias("text"))
    schema = f"doc_id {id_type}, text_key long, n_words long, hits array<struct<start: long, stop: long>>, items array<string>"
    scans = []
    for block in benchmark_blocks(benchmark, item_col, item_text_col, pattern_chars):
        strings = spark.sparkContext.broadcast(BenchmarkStrings(block))
        scans.append(texts.mapInArrow(lambda batches, strings=strings: _scan(batches, strings), schema))
    merged = (reduce(DataFrame.unionByName, scans).groupBy("doc_id", "text_key", "n_words")
              .agg(F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_set("items")).alias("items"),
                   (F.count(F.lit(1)) / len(scans)).cast("int").alias("copies")))
    n_hit = F.size(F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["stop"] - 1)))))
    return (merged.withColumns({"n_hit": n_hit.cast("long"), "items": F.array_sort(F.array_distinct("items")),
                                "copy": F.explode(F.sequence(F.lit(1), F.col("copies")))})
            .select("doc_id", "n_words", "n_hit", "items", ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
                    "text_key"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Traces of the ``benchmark`` table in the whole ``documents`` table, items as count and digest."""
    found = contamination(read(spark, tables, "documents", "doc_id", "text"), read(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
