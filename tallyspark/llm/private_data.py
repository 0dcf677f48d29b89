"""Information-theoretic sanitisation of personal data.

Emails, addresses of machines, card numbers and phone numbers are protected entities.  A term that
keeps company with one entity gives it away even where the entity itself is blacked out, so the
corpus is asked how strongly each term of the same documents reveals it: the point-wise mutual
information of term and entity, as a share of all the information there is about the entity.  Terms beyond one
threshold are replaced by a general word, beyond a second one removed, in every document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.words import LETTER_OR_DIGIT, Words, mix, text_blocks
from tallyspark.session import checkpoint_dir, ship_package
from tallyspark.sources.tables import read

KINDS = ("email", "ip", "card", "phone")
#: Different texts that must show a term with an entity before it counts as evidence; copies are one text.
LEAST_TEXTS = 2
#: Shares of an entity's information beyond which a term is generalised, or removed.
GENERALISE, REMOVE = 0.85, 0.95
#: Terms are looked for through a bit map of this many bits, and then compared.
_MAP_BITS = 24

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+|@")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    """Whether a number passes the check-digit rule of payment cards."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(t - 9 if t > 9 else t for t in twice)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Emails, found from the @ outwards, so a long text without one costs a single search."""
    free = 0  # a name can't begin before this place
    for found in _AT.finditer(text):
        at = found.start()
        name = text[free:at]
        begin = at - (len(name) - len(name.rstrip(_LOCAL)))
        if begin < at and found.end() > at + 1:
            yield begin, found.end()
            free = found.end()
        else:
            free = at + 1


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in a text, by kind and place."""
    digits = lambda m: _NOT_DIGIT.sub("", m[0])
    found = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(x[-4:]) <= 255 and not x[:-4].strip("0") for x in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= m.end() - m.start() and 13 <= len(d := digits(m)) <= 19 and _luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return found


def _places(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end in characters, and the hash, of each word."""
    characters = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
    return characters[words.starts], characters[words.ends], words.hashes()


def _company(text: str, entities: list[tuple[str, int, int]]) -> tuple[int, list[int], list[int]]:
    """A hash of all words in their order, and the different entities and other words of a text, hashed."""
    _, offsets, data = next(text_blocks(pa.array([text])))
    starts, ends, hashes = _places(Words(offsets, data, LETTER_OR_DIGIT))
    free, names = np.ones(len(starts), dtype=bool), set()
    for kind, a, b in entities:
        free[np.searchsorted(ends, a, side="right"):np.searchsorted(starts, b)] = False
        value = text[a:b].lower() if kind in ("email", "ip") else _NOT_DIGIT.sub("", text[a:b])
        names.add(int.from_bytes(hashlib.blake2b(f"{kind}:{value}".encode(), digest_size=8).digest(), "little", signed=True))
    told = mix(hashes * np.arange(1, 2 * len(hashes), 2, dtype=np.uint64)).sum(dtype=np.uint64)
    return int(told.view(np.int64)), sorted(names), np.unique(hashes[free]).view(np.int64).tolist()


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_HASHES = pa.list_(pa.int64())


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, company = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            found = find_entities(text)
            spans.append([dict(zip(("kind", "start", "end"), x)) for x in found])
            company.append(_company(text, found) if found else (None, None, None))
        told, names, terms = zip(*company) if company else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(spans, _SPANS), pa.array(told, pa.int64()), pa.array(names, _HASHES), pa.array(terms, _HASHES)],
            ["doc_id", "text_key", "spans", "told", "names", "terms"])


def _pair(batches: Iterator[pa.RecordBatch], bits) -> Iterator[pa.RecordBatch]:
    """Documents and texts per entity in the bit map and term, summed over each batch."""
    for batch in batches:
        by_entity: dict[int, list[tuple[np.ndarray, int]]] = {}
        for names, terms, copies in zip(*(batch.column(c) for c in ("names", "terms", "copies"))):
            names, terms = names.values.to_numpy(), terms.values.to_numpy()
            for name in names[_occurring(names.view(np.uint64), bits.value)].tolist():
                by_entity.setdefault(name, []).append((terms, copies.as_py()))
        for name, met in by_entity.items():
            terms, at = np.unique(np.concatenate([t for t, _ in met]), return_inverse=True)
            together = np.bincount(at, np.repeat([n for _, n in met], [len(t) for t, _ in met]), len(terms)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(terms), name)), pa.array(terms), pa.array(together), pa.array(np.bincount(at, minlength=len(terms)))],
                                             ["entity", "term", "together", "texts"])


def _bit_map(terms: DataFrame) -> np.ndarray:
    """The terms' places in a bit map of fixed size, whatever their number."""
    place = F.shiftrightunsigned("term", 64 - _MAP_BITS) + 1  # Spark numbers places from 1
    parts = terms.select(place.alias("place")).groupBy(F.expr("bitmap_bucket_number(place)").alias("part")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits")).collect()
    out = np.zeros(1 << _MAP_BITS >> 3, dtype=np.uint8)
    for part, bits in parts:
        out[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return out


def _occurring(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = (hashes >> np.uint64(64 - _MAP_BITS)).astype(np.int64)
    return np.flatnonzero(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1)


def _count(batches: Iterator[pa.RecordBatch], bits) -> Iterator[pa.RecordBatch]:
    """Documents per term, for terms in the bit map, summed over each batch."""
    for batch in batches:
        found = [np.zeros(0, dtype=np.uint64)]
        for _, offsets, data in text_blocks(batch.column("text")):
            words = Words(offsets, data, LETTER_OR_DIGIT)
            hashes = words.hashes()
            at = _occurring(hashes, bits.value)
            row = np.searchsorted(words.first, at, side="right")
            order = np.lexsort((hashes[at], row))
            row, terms = row[order], hashes[at][order]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (row[1:] != row[:-1]) | (terms[1:] != terms[:-1])
            found.append(terms[new])
        terms, documents = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(documents)], ["term", "documents"])


def _locate(batches: Iterator[pa.RecordBatch], bits) -> Iterator[pa.RecordBatch]:
    """Places of the words in the bit map."""
    for batch in batches:
        for first, offsets, data in text_blocks(batch.column("text")):
            words = Words(offsets, data, LETTER_OR_DIGIT)
            starts, ends, hashes = _places(words)
            at = _occurring(hashes, bits.value)
            row = np.searchsorted(words.first, at, side="right") - 1
            before = starts_of_rows(offsets, words.data)[row]
            rows = pa.array(first + row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("text_key").take(rows), pa.array(hashes[at].view(np.int64)),
                 pa.array(starts[at] - before), pa.array(ends[at] - before)], ["doc_id", "text_key", "term", "start", "end"])


def starts_of_rows(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The characters before each row's text."""
    return np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets[:-1]]


def revealing_terms(company: DataFrame, texts: DataFrame, documents: int) -> DataFrame:
    """Terms (hashed) that reveal an entity, with the largest share of its information that they give.

    ``company`` has a row (row, told, names, terms) for each document with entities.  Only an entity
    that different texts have can have evidence, so only the terms of such entities are paired.  A
    term is in at least as many documents as in those with entities; one that is too common by this
    alone can't reveal anything and isn't counted in all texts.
    """
    spark = texts.sparkSession
    seen = (company.select("told", F.explode("names").alias("entity")).groupBy("entity", "told").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("entity").agg(F.sum("n").alias("seen"), F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= LEAST_TEXTS).drop("texts").checkpoint(eager=True))
    repeated = spark.sparkContext.broadcast(_bit_map(seen.select(F.col("entity").alias("term"))))
    once = company.groupBy("told").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("copies")).select("row", "copies")
    pairs = (company.join(once, "row").select("names", "terms", "copies")
             .mapInArrow(lambda batches: _pair(batches, repeated), "entity long, term long, together long, texts long")
             .groupBy("entity", "term").agg(F.sum("together").alias("together"), F.sum("texts").alias("texts"))
             .where(F.col("texts") >= LEAST_TEXTS))
    alone = F.log(F.least(F.col("seen") / documents, F.lit(0.5)))  # minus the entity's information
    share = lambda having: 1 - F.log(F.least(F.col("together") / F.col(having), F.lit(1.0))) / alone
    least = company.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("least"))
    pairs = pairs.join(seen, "entity").join(least, "term").where(share("least") >= GENERALISE).checkpoint(eager=True)
    bits = spark.sparkContext.broadcast(_bit_map(pairs.select("term").distinct()))
    common = (texts.select("text").mapInArrow(lambda batches: _count(batches, bits), "term long, documents long")
              .groupBy("term").agg(F.sum("documents").alias("documents")))
    return pairs.join(common, "term").groupBy("term").agg(F.max(share("documents")).alias("share")).where(F.col("share") >= GENERALISE)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data and the terms that reveal it; one row per document.

    Columns: doc_id, text_key (xxhash64 of the text), entities and terms, lists of (kind, start,
    end) in characters.  A term's kind is ``term`` if it is to be generalised and ``secret`` if it
    is to be removed.  NULL counts as empty text, repeated rows get equal results, and an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("string").alias("text"))
    spans = "array<struct<kind: string, start: long, end: long>>"
    found = texts.mapInArrow(_find, f"doc_id {id_type}, text_key long, spans {spans}, told long, names array<long>, terms array<long>")
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint(eager=True)
    company = found.where("told IS NOT NULL").select("row", "told", "names", "terms")
    terms = revealing_terms(company, texts, found.count()).checkpoint(eager=True)
    bits = spark.sparkContext.broadcast(_bit_map(terms.select("term")))
    placed = texts.mapInArrow(lambda batches: _locate(batches, bits), f"doc_id {id_type}, text_key long, term long, start long, end long")
    kind = F.when(F.col("share") >= REMOVE, "secret").otherwise("term")
    placed = (placed.join(terms, "term").groupBy("doc_id", "text_key")
              .agg(F.array_sort(F.collect_set(F.struct("start", "end", kind.alias("kind")))).alias("places")))
    entities = found.select("doc_id", "text_key", F.col("spans").alias("entities"))
    joined = entities.alias("e").join(placed.alias("p"), F.col("e.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("e.text_key") == F.col("p.text_key")), "left")
    apart = lambda t: ~F.exists("entities", lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"]))
    tidy = F.transform(F.filter(F.coalesce("places", F.array()), apart), lambda t: F.struct(t["kind"].alias("kind"), t["start"].alias("start"), t["end"].alias("end")))
    return joined.select("e.doc_id", "e.text_key", "entities", tidy.alias("terms"))


def _replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put [kind] in the place of entities, a general word in that of terms, and nothing in that of secrets."""
    for batch in batches:
        out = []
        for text, *found in zip(*(batch.column(c).to_pylist() for c in ("text", "entities", "terms"))):
            text, parts, done = text or "", [], 0
            for span in sorted((s for spans in found for s in spans or ()), key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= done:
                    word = text[span["start"]:span["end"]]
                    general = "[number]" if word.isdigit() else "[name]" if word[:1].isupper() else "[word]"
                    parts += [text[done:span["start"]], {"term": general, "secret": ""}.get(span["kind"], f"[{span['kind']}]")]
                    done = span["end"]
            out.append("".join([*parts, text[done:]]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.string())], ["doc_id", "text"])


def sanitised(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents' texts without personal data and without terms that reveal it: doc_id, text."""
    found = personal_data(docs, id_col, text_col).dropDuplicates(["doc_id", "text_key"])
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    joined = texts.join(found, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
    id_type = docs.schema[id_col].dataType.simpleString()
    return joined.select("doc_id", "text", "entities", "terms").mapInArrow(_replace, f"doc_id {id_type}, text string")


def _spelled(spans: str) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))


def documents_with_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data and revealing terms in the whole ``documents`` table: counts, digest and places."""
    found = personal_data(read(spark, tables, "documents", "doc_id", "text"))
    counts = [F.expr(f"CAST(size(filter(entities, s -> s.kind = '{kind}')) AS BIGINT) AS n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.array_join(_spelled("entities"), ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(_spelled("entities"), _spelled("terms")), ",").alias("spans"))
