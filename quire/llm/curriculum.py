"""Mixing sources to target weights, with weights that change during training.

Every source has a weight schedule over training time, which runs from 0 to 1.
Its integral is the source's demand of words up to each moment.  Documents of a
source stand in a fixed shuffled order; where the words before a document meet
the demand, its turn has come.  Sorting all documents by that moment gives the
order of training.  A source that owes more words than it has starts over.

Everything is DataFrame work: running totals are taken in two levels (sums of
small buckets, then rows within one bucket), so a source that holds a third of
all documents still spreads over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.llm.stored import stored

WEIGHTS = (5.0, 2.0, 1.0)
SLOPES = (-0.5, 0.0, 0.5)   # early, even and late sources
MOST_REPEATS = 3
BUCKETS = 4096              # parts of a source for its running totals


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   slopes: tuple[float, ...] = SLOPES, most: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code point order, the
    empty name last, get ``weights`` in turn and share the sum of all sizes by them.
    A target stops at ``most`` times its source's size; the excess goes to the others
    by weight until no target is above its limit.  ``slope`` says how the source's
    weight changes: from 1 - slope at the start to 1 + slope at the end.

    The limits fall in the order of size / weight: with the first k sources at their
    limit, the others get (total - their limits) / (other weights) per unit of
    weight, and k is the first number for which the next source stays below its own.
    """
    place = F.row_number().over(Window.orderBy(F.col("source") == "", F.col("source"))) - 1
    cycle = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.col("place") % len(values) + 1).cast("int"))
    ranked = sizes.withColumn("place", place).select(
        "source", "source_size", cycle(weights).alias("weight"), cycle(slopes).alias("slope"))
    every = Window.partitionBy()
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source") == "", "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    others = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    shared = ranked.withColumn("rate", left / others).withColumn(
        "below", F.col("weight") * F.col("rate") <= most * F.col("source_size")).withColumn(
        "k", F.row_number().over(by_room))
    rate = F.min(F.when(F.col("below"), F.struct("k", "rate"))).over(every)["rate"]
    return shared.select("source", "source_size", "slope", F.least(
        F.col("weight") * F.coalesce(rate, F.lit(float("inf"))),
        (most * F.col("source_size")).cast("double")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, slopes: tuple[float, ...] = SLOPES,
                most: int = MOST_REPEATS, seed: int = 7, ordered: bool = True) -> DataFrame:
    """Plan which documents are read when, so that sources meet their target weights.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Returns a row per row of
    ``docs`` in the order of its first turn: ``row`` (all columns of ``docs`` as one
    struct, so their names cannot clash), ``size`` (words), ``source_size``,
    ``target`` (of its source), ``taken`` (words read of it, repeats counted) and
    ``turns``, one moment of training time (0 to 1) per reading.

    Whole rounds over a source take every document once.  In the last round the
    reading stops at the word where the target is met, so at most one document of a
    source is read in part.  Null and wordless texts have size 0 and no turn.  A null
    source is a source of its own.  Equal rows share one place in the order, so
    reruns agree.  Without ``ordered`` the rows are not sorted, for callers that do it.
    """
    read = docs.select(F.struct("*").alias("row"), word_count(F.col("text")).alias("size"),
                       F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source"),  # null: ""
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("place"))
    read = read.withColumn("bucket", F.shiftrightunsigned("place", 64 - BUCKETS.bit_length() + 1))
    buckets = stored(read.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mix-buckets")
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, slopes, most)
    by_bucket = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.withColumn("before", F.coalesce(F.sum("words").over(by_bucket), F.lit(0))).drop("words")
    offsets = stored(offsets.join(targets, "source"), "mix-offsets")

    within = Window.partitionBy("source", "bucket").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    read = read.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    read = read.join(offsets, ["source", "bucket"])
    start, size = F.col("before") + F.col("inside"), F.col("size")
    words, target = F.col("source_size"), F.round("target").cast("long")
    rounds = F.when(words > 0, F.floor(target / words)).otherwise(0)
    part = F.greatest(F.lit(0), F.least(size, target - rounds * words - start))
    turns = F.transform(F.sequence(F.lit(0), (rounds + F.when(part > 0, 1).otherwise(0)).cast("int")),
                        lambda k: _moment((k * words + start) / F.col("target"), F.col("slope")))
    mixed = read.select(
        "row", "size", "source_size", "target", (rounds * size + part).cast("long").alias("taken"),
        F.when(size > 0, F.slice(turns, 1, F.size(turns) - 1)).otherwise(F.array().cast("array<double>"))
        .alias("turns"), "place")
    if ordered:
        mixed = mixed.orderBy(F.coalesce(F.get("turns", F.lit(0)), F.lit(2.0)), "place")
    return mixed.drop("place")


def _moment(share: Column, slope: Column) -> Column:
    """When a source with this weight slope has delivered ``share`` of its words.

    Its weight at time t is 1 + slope (2t - 1), so its demand up to t is
    slope t^2 + (1 - slope) t; this is the inverse.
    """
    even = 1 - slope
    return F.when(slope == 0, share).otherwise(
        (F.sqrt(even * even + 4 * slope * share) - even) / (2 * slope) + 0.0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with changing source weights reads."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source"))
    return mixed.select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", "taken",
                        F.get("turns", F.lit(0)).alias("first_turn"))
