"""Packing tokenised documents into training sequences of a fixed length.

Each partition packs its pieces by best-fit decreasing and certifies the result: dual feasible
functions give a number of sequences that no packing of these pieces can go below.  A partition
that meets its bound is settled, but for its emptiest sequence.  Partitions with a gap, and those
emptiest sequences, exchange their documents over fewer partitions and pack again, until a round
saves nothing.  Only lengths and digests move between partitions, never texts or token ids.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_dir, ship_package
from tallyspark.sources.tables import read

CAPACITY = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
#: Ends every document.
END_ID = 0
#: Encoded words that a Python worker remembers, and the longest of them.
REMEMBERED_WORDS, REMEMBERED_CHARS = 800_000, 64
#: Characters of a text that are split into words at once.
STRETCH_CHARS = 1_000_000
#: Pieces that one task packs when documents are exchanged.
PIECES_PER_TASK = 200_000

#: A word of Latin letters, perhaps with a stop or comma after it.
_PLAIN = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([.,]?)")

_TOKENIZERS: dict[int, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts word by word, remembering words; for tokenizers that never join words over a space."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}
        self.stops = {s: np.array(self.tokenizer.encode(s, add_special_tokens=False).ids, dtype="<u4").tobytes() for s in ("", ".", ",")}

    def _encode_stems(self, stems: list[str]) -> None:
        """Encode words of letters alone in one go; the tokenizer tells which id belongs to which word."""
        if stems:
            code = self.tokenizer.encode(" ".join(stems), add_special_tokens=False)
            ids, owners = np.array(code.ids, dtype="<u4"), np.array(code.word_ids)
            ends = np.searchsorted(owners, np.arange(len(stems)), side="right").tolist()
            data = ids.tobytes()
            self.stems.update(zip(stems, (data[4 * a:4 * b] for a, b in zip([0, *ends], ends))))

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Encode the new words among ``words``: letters by their lower-case form, a last stop or comma by itself."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.stems.clear()
        new = {w for w in words if w not in self.known}
        plain = [m for m in map(_PLAIN.fullmatch, new) if m]
        self._encode_stems(list({stem for m in plain if (stem := m[1].lower()) not in self.stems}))
        encoded = {m[0]: self.stems[m[1].lower()] + self.stops[m[2]] for m in plain}
        others = list(new - encoded.keys())
        codes = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        encoded.update((w, np.array(c.ids, dtype="<u4").tobytes()) for w, c in zip(others, codes))
        self.known.update((w, ids) for w, ids in encoded.items() if len(w) <= REMEMBERED_CHARS)
        return encoded

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        out, start = [], 0
        while start < len(text):
            end = text.find(" ", start + STRETCH_CHARS)
            end = len(text) if end < 0 else end
            words = text[start:end].replace("\n", " ").split(" ")  # other white space stays inside words
            try:
                out.append(b"".join([self.known[w] for w in words]))
            except KeyError:
                encoded = self._learn(words)
                out.append(b"".join([encoded[w] if w in encoded else self.known[w] for w in words]))
            start = end
        return b"".join(out)


def _cut(batches: Iterator[pa.RecordBatch], definition, capacity: int) -> Iterator[pa.RecordBatch]:
    """Tokenise documents and cut the ones beyond the capacity."""
    key = zlib.crc32(definition.value.encode())
    encoder = _TOKENIZERS.get(key) or _TOKENIZERS.setdefault(key, WordEncoder(definition.value))
    end = np.array([END_ID], dtype="<u4").tobytes()
    for batch in batches:
        rows, pieces, starts, lengths, digests = [], [], [], [], []
        for row, text in enumerate(batch.column("text")):
            ids = encoder.encode(text.as_py() or "") + end
            for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                part = ids[4 * start:4 * (start + capacity)]
                rows.append(row)
                pieces.append(piece)
                starts.append(start)
                lengths.append(len(part) // 4)
                digests.append(zlib.crc32(part))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
             pa.array(lengths, pa.int64()), pa.array(digests, pa.int64())],
            ["doc_id", "piece", "start", "length", "ids_crc32"])


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of these lengths can go below.

    For each threshold t up to half the capacity, the dual feasible function counts lengths above
    capacity - t as whole bins, drops those below t and keeps the rest; the best sum counts.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    larger = np.concatenate((np.cumsum(count[::-1])[::-1], [0]))  # how many are at least as long
    volume = np.concatenate(([0], np.cumsum(count * np.arange(capacity + 1))))
    t = np.arange(capacity // 2 + 1)
    return int((larger[capacity - t + 1] + -(-(volume[capacity - t + 1] - volume[t]) // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack longest first, each into the fullest bin with room: the bins, the offsets, and each bin's free space."""
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, made = 0, 0  # bit r of rooms: some bin has r places left
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, made = capacity, made, made + 1
        bins[item], offsets[item] = chosen, capacity - room
        left = room - length
        by_room[left].append(chosen)
        rooms |= 1 << left
    free = np.zeros(made, dtype=np.int64)
    for room, here in enumerate(by_room):
        free[here] = room
    return bins, offsets, free


def _pack(batches: Iterator[pa.RecordBatch], capacity: int, turn: int) -> Iterator[pa.RecordBatch]:
    """Pack a partition; documents of an uncertified packing and of the emptiest sequence stay open."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    pieces = pa.Table.from_batches(batches).combine_chunks()
    lengths = pieces.column("length").to_numpy()
    bins, offsets, free = best_fit_decreasing(lengths, capacity)
    if len(free) > fewest_bins(lengths, capacity):
        still_open = free[bins] > 0
    else:
        still_open = (bins == int(free.argmax())) & (free[bins] > 0)
    first = (turn << 56) + (TaskContext.get().partitionId() << 32)
    for name, values in (("sequence_id", first + bins), ("offset", offsets), ("open", still_open)):
        pieces = pieces.append_column(name, pa.array(values))
    yield from pieces.to_batches()


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of each document: doc_id, piece, start, length and ids_crc32."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(lambda batches: _cut(batches, definition, capacity),
                        f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"))


def pack(pieces: DataFrame, capacity: int = CAPACITY, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` of 1 to ``capacity``.

    Sequences have no gaps: a piece begins where the one before it ends.  Other columns are kept.
    """
    checkpoint_dir(pieces.sparkSession)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long, open boolean"
    done, rest, before, turn = [], pieces, None, 0
    while True:
        packed = rest.mapInArrow(lambda batches, turn=turn: _pack(batches, capacity, turn), schema).checkpoint(eager=True)
        waiting = packed.where("open").agg(F.count(F.lit(1)), F.countDistinct("sequence_id")).first()
        sequences = packed.agg(F.countDistinct("sequence_id")).first()[0] if before is not None else None
        if not waiting[0] or (before is not None and sequences >= before):
            # An exchange that needs more sequences than before is undone.
            done.append(packed if before is None or sequences <= before else waiting_rows)
            break
        waiting_rows = packed.where("open")
        done.append(packed.where("NOT open"))
        tasks = -(-waiting[0] // pieces_per_task)
        rest = waiting_rows.drop("sequence_id", "offset", "open").repartition(tasks, F.xxhash64(*pieces.columns, F.lit(turn)))
        before, turn = waiting[1], turn + 1
    return reduce(DataFrame.unionByName, done).drop("open")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents and pack them; one row per piece with its place in a sequence.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.  Only documents beyond
    the capacity are cut.  NULL and empty texts are the end id alone; repeated rows are packed as
    documents of their own, and a NULL doc_id is kept as it is.
    """
    return pack(cut_documents(docs, tokenizer_path, capacity, id_col, text_col), capacity)


def packed_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The whole ``documents`` table in training sequences; the tokenizer's folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read(spark, tables, "documents", "doc_id", "text"), path)
