"""Conversations in reply order, without the text that messages quote.

Lines that begin with ``>`` repeat earlier messages; the number of marks is the
quote's level.  Every quoted line is normalised, hashed and looked up among the
lines that messages of the same conversation wrote themselves.  The message quoted
most at the lowest level that leads to any is the one replied to.

Everything is DataFrame work.  A quoted line leads to the last message before the
quote that wrote it, so a line that everybody repeats gives one match and not one
per pair of messages.  Long conversations are searched in stretches of turns, so
such a line does not end in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.llm.stored import stored

QUOTE = r"^[ \t]*>[> \t]*"
STRETCH = 512           # turns searched together


def quote_level(line: Column) -> Column:
    """Number of ``>`` marks before the text of a line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), r"[^>]", ""))


def _key(line: Column) -> Column:
    """Hash of a line without quote marks, letter case and repeated white space."""
    plain = F.trim(F.regexp_replace(F.regexp_replace(line, QUOTE, ""), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(F.lower(plain)))


def _writers(lines: DataFrame) -> DataFrame:
    """Each message's quoted lines with ``source``, the last earlier turn that wrote the line itself."""
    place = ["conv_id", "key", "stretch"]
    lines = lines.withColumn("stretch", F.floor(F.col("turn").cast("double") / STRETCH))
    written, quoted = F.when(F.col("level") == 0, F.col("turn")), F.col("level") > 0
    earlier = lambda keys, by: Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    before = (lines.groupBy(place).agg(F.max(written).alias("written"))
              .withColumn("before", F.max("written").over(earlier(place[:2], "stretch")))
              .where("before is not null").drop("written"))
    found = (lines.repartition(*place).groupBy(*place, "turn").agg(
        F.max(written).alias("written"), F.min(F.when(quoted, F.col("level"))).alias("level"),
        F.max(F.when(quoted, F.col("size"))).alias("size"))
        .withColumn("within", F.max("written").over(earlier(place, "turn"))).where("level is not null"))
    return (found.join(before, place, "left").withColumn("source", F.coalesce("within", "before"))
            .where("source is not null"))


def thread_messages(messages: DataFrame) -> DataFrame:
    """Link every message to the one it replies to and take the quotes out.

    ``messages`` needs ``conv_id``, ``turn`` (rising with time), ``role`` and
    ``text``.  Returns a row per message, sorted by ``conv_id``, ``thread`` and
    ``turn``, so that every reply follows what it answers: ``conv_id``, ``thread``
    (turn of the message that began the thread), ``turn``, ``reply_to`` (turn of the
    message answered; null if it quotes none), ``depth`` (replies above it), ``role``
    and ``text`` (own lines only).

    Of several messages quoted equally much, the latest is answered.  If the message
    quoted directly is missing, the reply goes to the one that it quoted.  Quotes that
    match nothing earlier are taken out all the same.  Null text gives null text; rows
    without conv_id or turn begin a thread of their own.
    """
    messages = messages.select("conv_id", "turn", "role", "text")
    lines = (messages.where("conv_id is not null and turn is not null")
             .select("conv_id", "turn", F.explode(F.split("text", "\n")).alias("line"))
             .select("conv_id", "turn", quote_level(F.col("line")).alias("level"), _key(F.col("line")).alias("key"),
                     F.length("line").alias("size")).where("key is not null"))
    answered = (_writers(lines).groupBy("conv_id", "turn", "level", "source").agg(F.sum("size").alias("size"))
                .groupBy("conv_id", "turn").agg(F.max_by("source", F.struct(-F.col("level"), "size", "source")).alias("reply_to")))

    # follow the links upwards, twice as far each time; a link that has reached the top rests
    links = stored(answered, "answers")
    replies = links.select("conv_id", F.col("turn").alias("thread"), F.lit(True).alias("open"))
    links = stored(links.withColumn("thread", F.col("reply_to")).join(replies, ["conv_id", "thread"], "left").select(
        "conv_id", "turn", "reply_to", "thread", F.lit(1).alias("depth"),
        F.coalesce("open", F.lit(False)).alias("open")), "reply-links")
    while not links.where("open").isEmpty():
        above = links.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("higher"),
                             F.col("depth").alias("more"), F.col("open").alias("further"))
        higher = links.where("open").join(above, ["conv_id", "thread"]).select(
            "conv_id", "turn", "reply_to", F.col("higher").alias("thread"),
            (F.col("depth") + F.col("more")).alias("depth"), F.col("further").alias("open"))
        links = stored(links.where("not open").union(higher), "reply-links")
    links = links.drop("open")
    own = F.array_join(F.filter(F.split("text", "\n"), lambda line: quote_level(line) == 0), "\n")
    return (messages.join(links, ["conv_id", "turn"], "left").select(
        "conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "reply_to",
        F.coalesce("depth", F.lit(0)).alias("depth"), "role", F.trim(own).alias("text"))
        .orderBy("conv_id", "thread", "turn"))
