"""Near duplicates by min-max hashing over word shingles.

A permutation of the shingle hashes gives two signature values, its minimum and its maximum, so
half the permutations do.  Values are banded; texts that share a band are candidates, and a pair
is linked only after comparing the full shingle sets.

Texts with equal sets are one node from the start.  Within a band, every text is compared with
the band's first text (its hub) only, which joins a large group of copies with one comparison per
copy.  Texts that this leaves outside their hub's group are then compared with all texts of the
same hub, in blocks of bounded size that give out nothing but links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.graph import components
from tallyspark.llm.words import NOT_SPACE, Words, mix, shingle_hashes, small_batches, text_blocks
from tallyspark.session import checkpoint_dir, ship_package
from tallyspark.sources.tables import read

#: 90 permutations give 180 values in 36 bands of 5: a pair at a similarity of 0.8 shares no band
#: with a probability of (1 - 0.8 ** 5) ** 36, less than one in a million.
PERMUTATIONS, BAND_VALUES = 90, 5
#: One bit of each value is kept to rule pairs out before reading their texts: at a similarity of
#: 0.8, 18 of 180 bits differ on average, and more than 40 less than once in a million pairs.
MOST_BITS = 40
#: Texts on each side of a block.
BLOCK_TEXTS = 500
_HASHES_AT_ONCE = 8192

_random = np.random.default_rng(20)
_FACTORS = (_random.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint64).astype(np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _random.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint64).astype(np.uint32)[:, None]
_BAND_WEIGHTS = _random.integers(0, 1 << 63, BAND_VALUES, dtype=np.uint64) | np.uint64(1)


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, offsets, data in text_blocks(column):
        words = Words(offsets, data, NOT_SPACE)
        hashes, first = shingle_hashes(words.hashes(), words.first, size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield np.unique(hashes[a:b])


def min_max(hashes: np.ndarray) -> np.ndarray:
    """The smallest values under all permutations, then the largest."""
    low, high = np.full(PERMUTATIONS, 0xFFFFFFFF, dtype=np.uint32), np.zeros(PERMUTATIONS, dtype=np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), _HASHES_AT_ONCE):
        permuted = short[None, start:start + _HASHES_AT_ONCE] * _FACTORS
        permuted += _SHIFTS
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    return np.concatenate((low, high))


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Set size, set fingerprint, band keys and one bit per signature value of each text."""
    for batch in batches:
        n = batch.num_rows
        counts, marks, values = np.zeros(n, dtype=np.int64), np.zeros((n, 2), dtype=np.uint64), np.zeros((n, 2 * PERMUTATIONS), dtype=np.uint32)
        for row, hashes in enumerate(_shingle_sets(batch.column("text"), size)):
            counts[row] = len(hashes)
            marks[row] = hashes.sum(), (hashes * (hashes >> np.uint64(17) | np.uint64(1))).sum()
            values[row] = min_max(hashes)
        banded = values.reshape(n, -1, BAND_VALUES).astype(np.uint64)
        bands = mix((banded * _BAND_WEIGHTS).sum(axis=2) + np.arange(banded.shape[1], dtype=np.uint64)).view(np.int64)
        bits = np.zeros((n, 192), dtype=bool)
        bits[:, :values.shape[1]] = (values * np.uint32(0x9E3779B1)) >> np.uint32(31)
        packed = np.packbits(bits, axis=1).view(np.int64)
        lists = [pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel())) for x in (bands, packed)]
        full = pa.array(counts > 0)
        sets = pa.array([m.tobytes() for m in marks], pa.binary())
        nothing = pa.scalar(None)
        columns = [sets, *lists]
        columns = [pa.compute.if_else(full, c, nothing.cast(c.type)) for c in columns]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(counts), *columns],
                                         ["doc_id", "text_key", "n_shingles", "set", "bands", "bits"])


def _compare(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets are similar enough."""
    for batch in batches:
        linked = []
        for left, right in zip(_shingle_sets(batch.column("text_a"), size), _shingle_sets(batch.column("text_b"), size)):
            both = len(np.intersect1d(left, right, assume_unique=True))
            linked.append(100 * both >= percent * (len(left) + len(right) - both))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _block_links(names: list[tuple[int, int, bool]], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between the asking texts of a block and its other texts, if of different groups."""
    asking = [k for k, name in enumerate(names) if name[2]]
    others = [k for k, name in enumerate(names) if not name[2]]
    if not asking or not others:
        return
    sizes = np.array([len(sets[k]) for k in others])
    known, place = np.unique(np.concatenate([sets[k] for k in others]), return_inverse=True)
    owner = np.repeat(np.arange(len(others)), sizes)
    for k in asking:
        at = np.minimum(np.searchsorted(known, sets[k]), len(known) - 1)
        shared = np.zeros(len(known), dtype=bool)
        shared[at[known[at] == sets[k]]] = True
        both = np.bincount(owner[shared[place]], minlength=len(others))
        for other in np.flatnonzero(100 * both >= percent * (len(sets[k]) + sizes - both)).tolist():
            node, group, _ = names[others[other]]
            if group != names[k][1]:
                yield names[k][0], node


def _compare_blocks(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Go through rows sorted by block, a block at a time."""
    block, names, sets = None, [], []
    for batch in chain(batches, [None]):
        links = []
        rows = zip(*(batch.column(c).to_pylist() for c in ("block", "node", "group", "asks")), _shingle_sets(batch.column("text"), size)) if batch else [(None,) * 5]
        for key, node, group, asks, hashes in rows:
            if key != block:
                links += _block_links(names, sets, percent)
                block, names, sets = key, [], []
            names.append((node, group, asks))
            sets.append(hashes)
        a, b = zip(*links) if links else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _differing_bits(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(3)), F.lit(0))


def _alike(percent: int) -> Column:
    """What any linked pair (size_a, bits_a, size_b, bits_b) fulfils."""
    return ((100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
            & (_differing_bits("bits_a", "bits_b") <= MOST_BITS))


def _as(nodes: DataFrame, side: str) -> DataFrame:
    return nodes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"size_{side}"), F.col("bits").alias(f"bits_{side}"))


def _confirmed(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that are linked: signatures rule most out, full texts decide."""
    likely = pairs.select("a", "b").distinct().join(_as(nodes, "a"), "a").join(_as(nodes, "b"), "b").where(_alike(percent)).select("a", "b")
    return (likely.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInArrow(lambda batches: _compare(batches, size, percent), "a long, b long").checkpoint(eager=True))


def _mixed_bands(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The texts (band, node, hub, group, hub_group) of bands that are not all in their hub's group yet."""
    placed = (members.join(groups.select(F.col("a").alias("node"), F.col("b").alias("group")), "node", "left")
              .join(groups.select(F.col("a").alias("hub"), F.col("b").alias("hub_group")), "hub", "left")
              .select("band", "node", "hub", F.coalesce("group", "node").alias("group"), F.coalesce("hub_group", "hub").alias("hub_group")))
    return placed.join(placed.where("group <> hub_group").select("band").distinct(), "band", "left_semi").checkpoint(eager=True)


def _links_of_outsiders(mixed: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare each text outside its hub's group with all texts of that hub, in blocks.

    Rows and columns of blocks are numbered by hash; a text takes part in a block for every number
    of the other side, so work spreads over tasks however large one hub's group is.
    """
    here = mixed.select("hub", "node", "group", "hub_group").distinct()
    here = here.union(here.select("hub", F.col("hub").alias("node"), F.col("hub_group").alias("group"), "hub_group").distinct())
    counts = here.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).alias("columns"),
                                     F.ceil(F.sum((F.col("group") != F.col("hub_group")).cast("long")) / BLOCK_TEXTS).alias("rows"))
    numbered = here.join(counts, "hub")
    side = lambda own, other: F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col(other) - 1),
                                                    lambda k: F.struct(F.pmod(F.xxhash64("node"), own).alias("own"), k.alias("other"))))
    asking = (numbered.where("group <> hub_group").withColumn("at", side("rows", "columns"))
              .select("node", "group", F.lit(True).alias("asks"), F.xxhash64("hub", "at.own", "at.other").alias("block")))
    others = (numbered.withColumn("at", side("columns", "rows"))
              .select("node", "group", F.lit(False).alias("asks"), F.xxhash64("hub", "at.other", "at.own").alias("block")))
    return (asking.union(others).join(texts, "node").repartition("block").sortWithinPartitions("block")
            .select("block", "node", "group", "asks", "text")
            .mapInArrow(lambda batches: _compare_blocks(batches, size, percent), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links), kept (doc_id is the component_id) and text_key (xxhash64 of the text).  Shingles
    are runs of lower-cased words; a shorter text is one shingle.  Texts without words, NULL
    included, and rows without a doc_id are linked with nothing and kept.  Repeated rows get equal
    results.  Other columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    small_batches(spark)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("string").alias("text"))
    signed = (texts.mapInArrow(lambda batches: _sign(batches, shingle_words),
                               f"doc_id {id_type}, text_key long, n_shingles long, set binary, bands array<long>, bits array<long>")
              .checkpoint(eager=True))
    nodes = (signed.where("set IS NOT NULL AND doc_id IS NOT NULL").groupBy("set", "n_shingles")
             .agg(F.min(F.struct("doc_id", "text_key")).alias("source"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
             .withColumn("node", F.monotonically_increasing_id()).checkpoint(eager=True))

    in_band = nodes.select("node", F.explode("bands").alias("band"))
    hubs = in_band.groupBy("band").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    members = in_band.join(hubs.select("band", "hub"), "band").where("node <> hub").checkpoint(eager=True)
    involved = members.select("node").union(members.select("hub")).distinct()
    wording = (nodes.join(involved, "node").select("node", "source.*").join(texts, ["doc_id", "text_key"])
               .select("node", "text").checkpoint(eager=True))
    links = _confirmed(members.select(F.col("node").alias("a"), F.col("hub").alias("b")), nodes, wording, shingle_words, percent)
    groups = components(links)
    groups = components(groups.union(_links_of_outsiders(_mixed_bands(members, groups), wording, shingle_words, percent)))

    named = nodes.join(groups.withColumnRenamed("a", "node"), "node", "left").select("set", "n_shingles", "source.doc_id", F.coalesce("b", "node").alias("group"))
    smallest = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "group").select("set", "n_shingles", "component_id")
    component = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component_id")), F.col("doc_id"))
    return (signed.select("doc_id", "text_key", "n_shingles", "set").join(named, ["set", "n_shingles"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_key"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near duplicates in the whole ``documents`` table, over shingles of four words."""
    return near_duplicates(read(spark, tables, "documents", "doc_id", "text"), shingle_words=4)
