"""Conversations rebuilt from messages that quote each other.

Lines that begin with ``>`` quote an earlier message, ``>>`` a message quoted there, and so on.
Quoted text is cut into sentences, each hashed in a normal form, and looked up among the sentences
that earlier messages of the same conversation wrote themselves; so are pairs of sentences, the whole
outermost quotation, and that together with what it quotes in turn.  The latest message that has the
most telling of these is the one replied to.  Replies are then put in order, without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.rank import ordered_index
from tallyspark.session import checkpoint_dir

#: One class of characters, not a repeated group, as Java matches each repeat of a group on its stack.
_MARKS = r"^[ \t>]*>"


def _lines(text: Column) -> Column:
    """The lines of a text as (level, words), the level being the number of quotation marks in front."""
    return F.transform(F.split(text, r"\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[ \t]", "")).alias("level"),
        F.regexp_replace(line, _MARKS + " ?", "").alias("words")))


def _sentences(lines: Column, level: Column) -> Column:
    """Hashes of the sentences on one level: lower case, letters and digits alone, whatever the line breaks."""
    own = F.transform(F.filter(lines, lambda line: line["level"] == level), lambda line: line["words"])
    tidy = F.transform(F.split(F.lower(F.array_join(own, " ")), r"[.!?]+(?:\s+|$)"), lambda s: F.regexp_replace(s, r"[^\p{L}\p{N}]+", " "))
    return F.transform(F.filter(F.transform(tidy, lambda s: F.trim(s)), lambda s: s != ""), lambda s: F.xxhash64(s))


def _passages(told: str, under: str) -> Column:
    """What a message can be known by, as (kind, hash): 0 a sentence or two in a row, 1 all it says, 2 that and what it quotes."""
    passage = lambda kind, *parts: F.struct(F.lit(kind).alias("kind"), F.xxhash64(F.lit(kind), *parts).alias("hash"))
    says, quotes = F.size(told) > 0, F.size(under) > 0
    pairs = F.transform(F.filter(F.arrays_zip(F.col(told).alias("a"), F.slice(told, 2, F.greatest(F.size(told), F.lit(1))).alias("b")), lambda p: p["b"].isNotNull()),
                        lambda p: passage(0, p["a"], p["b"]))
    whole = F.filter(F.array(F.when(says, passage(1, F.col(told))), F.when(says & quotes, passage(2, F.col(told), F.col(under)))), lambda p: p.isNotNull())
    return F.array_distinct(F.concat(F.transform(told, lambda s: passage(0, s)), pairs, whole))


def _answered(rows: DataFrame) -> DataFrame:
    """The turn that each quoting turn answers: (conv_id, turn, reply_to)."""
    known = rows.where("conv_id IS NOT NULL AND turn IS NOT NULL")
    one = lambda told, under, quoted: known.select("conv_id", "turn", F.explode(_passages(told, under)).alias("passage"), F.lit(quoted).alias("quoted"))
    said = (one("own", "quotes", False).unionByName(one("quotes", "deeper", True)).groupBy("conv_id", "passage", "turn")
            .agg(F.bool_or("quoted").alias("quoted"), F.bool_or(~F.col("quoted")).alias("written")))
    earlier = Window.partitionBy("conv_id", "passage").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    found = said.withColumn("by", F.max(F.when(F.col("written"), F.col("turn"))).over(earlier)).where("quoted AND by IS NOT NULL")
    shared = found.groupBy("conv_id", "turn", "by").agg(F.max("passage.kind").alias("kind"), F.count(F.lit(1)).alias("shared"))
    return shared.groupBy("conv_id", "turn").agg(F.max(F.struct("kind", "shared", "by")).alias("best")).select("conv_id", "turn", F.col("best.by").alias("reply_to"))


def _threads(parents: DataFrame) -> DataFrame:
    """Follow replies to the first message: (conv_id, turn, thread, depth).

    Each round doubles the way that a message has looked up; one that has reached a message
    without a parent takes no part in later rounds.
    """
    links = parents.select("conv_id", "turn", F.coalesce("reply_to", "turn").alias("thread"), F.col("reply_to").isNotNull().cast("long").alias("depth"))
    done, under_way = links.where("depth = 0"), links.where("depth > 0")
    while not under_way.isEmpty():
        above = done.where("depth > 0").unionByName(under_way).select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("further"))
        looked = under_way.join(above, ["conv_id", "thread"], "left").checkpoint(eager=True)
        done = done.unionByName(looked.where("next IS NULL").drop("next", "further"))
        under_way = looked.where("next IS NOT NULL").select("conv_id", "turn", F.col("next").alias("thread"), (F.col("depth") + F.col("further")).alias("depth"))
    return done


def reply_order(messages: DataFrame) -> DataFrame:
    """Link messages (conv_id, turn, role, text) by their quotations and order them by reply.

    Returns one row per message: conv_id, position (from 0, counted over all threads of the
    conversation, a reply always after the message it answers), turn, role, reply_to (the turn
    answered, NULL for none), thread (the turn that began it), depth (replies since then) and text
    without quotations.  Where several turns say the same, the one that also quotes the same is
    answered, else the latest before the reply.  NULL texts are empty; messages without a conv_id or a turn answer nothing and are not answered; repeated
    rows are separate messages with the same link.
    """
    checkpoint_dir(messages.sparkSession)
    rows = (messages.select("conv_id", "turn", "role", _lines(F.coalesce("text", F.lit(""))).alias("lines"))
            .withColumn("quoted", F.array_min(F.transform(F.filter("lines", lambda line: line["level"] > 0), lambda line: line["level"])))
            .withColumn("below", F.array_min(F.transform(F.filter("lines", lambda line: line["level"] > F.col("quoted")), lambda line: line["level"])))
            .select("conv_id", "turn", "role", *(_sentences(F.col("lines"), level).alias(name) for name, level in
                                                 (("own", F.lit(0)), ("quotes", F.col("quoted")), ("deeper", F.col("below")))),
                    F.trim(F.array_join(F.transform(F.filter("lines", lambda line: line["level"] == 0), lambda line: line["words"]), "\n")).alias("text"))
            .withColumn("row", F.monotonically_increasing_id()).checkpoint(eager=True))
    turns = rows.where("conv_id IS NOT NULL AND turn IS NOT NULL").select("conv_id", "turn").distinct()
    parents = turns.join(_answered(rows), ["conv_id", "turn"], "left").checkpoint(eager=True)
    linked = (rows.join(parents, ["conv_id", "turn"], "left").join(_threads(parents), ["conv_id", "turn"], "left")
              .select("conv_id", "turn", "role", "reply_to", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"), "text", "row"))
    placed = ordered_index(linked, [F.col("thread").asc_nulls_last(), F.col("turn").asc_nulls_last(), F.col("row").asc()], ["conv_id"], pos_col="position", size_col="messages")
    return placed.select("conv_id", "position", "turn", "role", "reply_to", "thread", "depth", "text")
