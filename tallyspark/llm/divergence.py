"""Audit of how differently the sources of a language write.

Every (language, source) group is a distribution over the terms that the language uses in enough
documents. Two groups are compared both ways by the squared difference of their shares relative to
the other's share, so a source that leans on terms the other hardly has stands out. Term counts
are kept as sorted (term number, count) arrays, cut into blocks of term numbers. A pair task gets
the arrays of two bundles of groups for one block and merges each unordered pair once: shared terms are
found by looking the shorter array up in the longer one, terms of one side only meet the other
side's share of an absent term, and the terms that neither has are priced by their number.

All arithmetic is on whole numbers. Shares are counted in billionths, so results do not depend on
how the table is partitioned.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.rank import ordered_index
from tallyspark.session import ship_package, staging_path
from tallyspark.sources.tables import read

#: A term belongs to a language's vocabulary from this many of its documents on.
LEAST_DOCUMENTS = 3
#: Terms reported for each group.
TOP_TERMS = 200

#: Term numbers of one block, and groups of one bundle: what a pair task holds is at most two
#: bundles of arrays of one block.
BLOCK_TERMS = 1 << 16
BUNDLE_GROUPS = 16
#: Different terms that a counting task holds before it passes its counts on.
_HELD_TERMS = 1_000_000
#: Bytes of text split into terms at once.
_PIECE_BYTES = 1 << 20

_COUNTS = "lang string, source string, term string, uses long, docs long"
_PAIRS = "lang string, source string, item string, value long"

#: Letters, ASCII ones in lower case, and all bytes of characters beyond ASCII stay; the rest separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a bounded part of it at a time."""
    text = text.translate(_TERM_BYTES)
    begin = 0
    while begin < len(text):
        end = text.find(b" ", begin + _PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[begin:end].split()
        begin = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each term and documents with it, per group; each group also gets a row without a term."""
    uses: dict[tuple[str, str], Counter] = defaultdict(Counter)
    docs: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in uses.items():
            found = docs[lang, source]
            words = [None, *(t.decode("utf-8", "replace") for t in terms)]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(words)), pa.repeat(source, len(words)), pa.array(words, pa.string()),
                 pa.array([0, *terms.values()], pa.int64()), pa.array([0, *(found[t] for t in terms)], pa.int64())],
                names=["lang", "source", "term", "uses", "docs"])
        uses.clear()
        docs.clear()

    held = 0
    for batch in batches:
        for text, lang, source in zip(batch["text"].cast(pa.large_binary()), batch["lang"].to_pylist(), batch["source"].to_pylist()):
            group = uses[lang, source]
            before, distinct = len(group), set()
            for terms in _pieces(text.as_py()):
                group.update(terms)
                distinct.update(terms)
            docs[lang, source].update(distinct)
            held += len(group) - before
            if held >= _HELD_TERMS:
                yield from counted()
                held = 0
    yield from counted()


def _shares(uses: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(10**9 * (uses + 1) / total), three digits at a time so that no step leaves 64 bits."""
    rest, share = uses + 1, np.zeros(len(uses), dtype=np.int64)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // total
        rest %= total
    return share + 1


def _gap(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Squared difference of two shares relative to the other one, rounded down."""
    return (own - other) ** 2 // other


def _merge(a: tuple, b: tuple, terms: int) -> tuple[int, int]:
    """Divergence of group a from b and of b from a over one block of ``terms`` terms.

    A group is its sorted term numbers, their shares, and its share of a term it does not have.
    """
    if len(a[0]) > len(b[0]):
        return _merge(b, a, terms)[::-1]
    (few, few_shares, few_none), (many, many_shares, many_none) = a, b
    at = np.searchsorted(many, few)
    shared = np.zeros(len(few), dtype=bool)
    inside = at < len(many)
    shared[inside] = many[at[inside]] == few[inside]
    both = at[shared]
    only_many = np.ones(len(many), dtype=bool)
    only_many[both] = False
    absent = terms - len(few) - int(only_many.sum())
    own = np.concatenate((few_shares[shared], few_shares[~shared], np.full(len(many) - len(both), few_none)))
    other = np.concatenate((many_shares[both], np.full(len(few) - len(both), many_none), many_shares[only_many]))
    none = np.array([few_none]), np.array([many_none])
    return (int(_gap(own, other).sum()) + absent * int(_gap(*none)[0]),
            int(_gap(other, own).sum()) + absent * int(_gap(*none[::-1])[0]))


def _price_pairs(table: pa.Table) -> pa.Table:
    """Both divergences of each pair of groups between two bundles, or within one, over one block."""
    rows = table.drop_columns("entries").to_pydict()
    groups = []
    for k in range(table.num_rows):
        total = rows["total"][k]
        if total == 0:  # a language without vocabulary
            groups.append((np.zeros(0, np.int64), np.zeros(0, np.int64), 1))
            continue
        entries = table["entries"][k].values
        uses = entries.field("uses").to_numpy(zero_copy_only=False)
        groups.append((entries.field("place").to_numpy(zero_copy_only=False), _shares(uses, total), int(_shares(np.zeros(1, np.int64), total)[0])))
    names, bundles, out = rows["source"], rows["bundle"], []
    across = len(set(bundles)) > 1
    for k, group in enumerate(groups):
        for m in range(k):
            if across and bundles[k] == bundles[m]:
                continue
            there, back = _merge(group, groups[m], rows["terms"][k])
            out += [(names[k], names[m], there), (names[m], names[k], back)]
    source, item, value = zip(*out) if out else ((), (), ())
    lang = rows["lang"][0]
    return pa.table({"lang": pa.array([lang] * len(out), pa.string()), "source": pa.array(source, pa.string()),
                     "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64())})


def _pair_values(used: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of each group from each other group of its language, over the whole vocabulary."""
    numbered = groups.withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).select(
        "lang", "source", "size", (F.col("in_vocabulary") + F.col("size")).alias("total"), F.floor(F.col("number") / BUNDLE_GROUPS).alias("bundle"),
        F.floor(F.max("number").over(Window.partitionBy("lang")) / BUNDLE_GROUPS).alias("last"))
    # Every group has an array in every block, an empty one where it uses none of the block's terms.
    blocks = groups.select("lang", "source", F.explode(F.sequence(F.lit(0), F.floor(F.greatest(F.col("size") - 1, F.lit(0)) / BLOCK_TERMS))).alias("block"),
                           F.lit(None).cast("struct<place:long,uses:long>").alias("entry"))
    entries = used.select("lang", "source", F.floor(F.col("number") / BLOCK_TERMS).alias("block"),
                          F.struct((F.col("number") % BLOCK_TERMS).alias("place"), "uses").alias("entry"))
    arrays = entries.unionByName(blocks).groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    sides = arrays.join(numbered, ["lang", "source"]).withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("last")))).select(
        "lang", "source", "block", "entries", "total", "bundle", F.least("bundle", "partner").alias("low"), F.greatest("bundle", "partner").alias("high"),
        F.least(F.lit(BLOCK_TERMS), F.col("size") - F.col("block") * BLOCK_TERMS).alias("terms"))
    return sides.groupBy("lang", "block", "low", "high").applyInArrow(_price_pairs, _PAIRS).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _term_values(used: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of each term that a group uses more than its whole language does."""
    language = groups.groupBy("lang").agg(F.sum("in_vocabulary").alias("lang_total"))
    sized = groups.join(language, "lang").select("lang", "source", (F.col("in_vocabulary") + F.col("size")).alias("total"),
                                                 (F.col("lang_total") + F.col("size")).alias("lang_total"))
    # Decimals only where a billion times the uses would leave 64 bits.
    share = ("1 + if({0} < 9000000000, (({0} + 1) * 1000000000) div {1}, (cast({0} + 1 as decimal(20, 0)) * 1000000000) div {1})")
    shares = used.join(sized, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), F.expr(share.format("uses", "total")).alias("own"),
                                                         F.expr(share.format("lang_uses", "lang_total")).alias("usual"))
    return shares.where("own > usual").select("lang", "source", "item", F.expr("(own - usual) * (own - usual) div usual").alias("value"))


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """How each (lang, source) group of documents differs from the others of its language.

    Returns lang, source, part, item, value, rank. Rows of part ``pair`` give the divergence from
    each other source of the language; rows of part ``term`` the ``top_terms`` terms that the group
    overuses most, measured against the whole language. NULL text, lang and source count as
    empty text. A group without terms has ``pair`` rows only; a language in which no term is in
    ``least_documents`` documents gives pairs of value 0. Repeated rows count as documents each. An empty table gives no rows, and
    other columns are ignored. Equal values rank by item.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    # All rows of a term meet in one partition, where its uses by each source and by the whole language are summed.
    of_term = Window.partitionBy("lang", "term")
    counts = (texts.mapInArrow(_count_terms, _COUNTS).repartition("lang", "term").groupBy("lang", "source", "term")
              .agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
              .select("lang", "source", "term", "uses", F.sum("uses").over(of_term).alias("lang_uses"), F.sum("docs").over(of_term).alias("docs")))
    path = staging_path(spark, "source-terms")
    counts.where((F.col("docs") >= least_documents) | F.col("term").isNull()).drop("docs").write.parquet(path)
    counts = spark.read.parquet(path)
    used = counts.where(F.col("term").isNotNull())
    vocabulary = ordered_index(used.select("lang", "term").distinct(), [F.col("term")], ["lang"], pos_col="number", size_col="size")
    sizes = vocabulary.groupBy("lang").agg(F.max("size").alias("size"))
    groups = counts.groupBy("lang", "source").agg(F.sum("uses").alias("in_vocabulary")).join(sizes, "lang", "left").fillna(0, ["size"])

    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    pairs = _pair_values(used.join(vocabulary.drop("size"), ["lang", "term"]), groups).withColumn("rank", F.row_number().over(order))
    terms = _term_values(used, groups).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(terms.withColumn("part", F.lit("term")).select(columns))


def sources_compared(spark: SparkSession, tables: str) -> DataFrame:
    """The audit of all documents."""
    return source_divergence(read(spark, tables, "documents", "text", "lang", "source"))
