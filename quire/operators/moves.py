"""The smallest set of moved rows that explains a new order.

Rows that follow each other in both orders are one run, and a run either moves as a whole
or stays.  So only runs are compared, of which an edited list has few.  The list is also
cut wherever everything before a place comes before everything after it in both orders;
each stretch between such cuts is solved for itself.
"""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.operators.joins import dense_ids

PART = 1 << 20  # rows whose neighbours are compared in one task


def staying(places: list[int], sizes: list[int]) -> list[int]:
    """The runs that stay, of runs given in the old order with their ``places`` in the new one.

    They hold the most rows that keep their order; of several such choices it is the one
    whose rows come earliest in the old order.
    """
    # the most rows that can stay from each run on, found from the end; ``best`` has them for
    # runs worth following, by place, with ever fewer rows
    follow, best, rows = [0] * len(places), [], []
    for i in reversed(range(len(places))):
        at = bisect_right(best, places[i])
        follow[i] = sizes[i] + (rows[at] if at < len(rows) else 0)
        start = at
        while start and rows[start - 1] <= follow[i]:
            start -= 1
        best[start:at], rows[start:at] = [places[i]], [follow[i]]
    kept, left, last = [], max(follow, default=0), 0
    for i, place in enumerate(places):
        if left and follow[i] == left and place > last:
            kept.append(i)
            left, last = left - sizes[i], place
    return kept


def _staying(runs: pd.DataFrame) -> pd.DataFrame:
    runs = runs.sort_values("old", ignore_index=True)
    return runs.iloc[staying(runs["new"].tolist(), runs["size"].tolist())][["part", "run"]]


def _highest_before(df: DataFrame, value, name: str) -> DataFrame:
    """Add the highest ``value`` of all earlier rows in the old order (0 for the first)."""
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_value", value)
    parts = df.groupBy("part").agg(F.max("_value").alias("_top")).select("part", F.max("_top").over(
        earlier(Window.partitionBy(F.lit(0)).orderBy("part"))).alias("_top"))  # one row for each million
    here = F.max("_value").over(earlier(Window.partitionBy("part").orderBy("old")))
    return df.withColumn("_here", here).join(parts, "part").withColumn(
        name, F.coalesce(F.greatest("_here", "_top"), F.lit(0))).drop("_value", "_here", "_top")


def moved_rows(before: DataFrame, after: DataFrame, key: str, order: list[str], part: int = PART) -> DataFrame:
    """Keys that moved between two ordered versions, as few as possible.

    Only keys that occur exactly once in each version take part, so added and removed
    rows move nothing.  Rows are in ascending ``order``.  Returns ``key`` with
    ``before_position`` and ``after_position``, the values of the first column of ``order``.
    """
    def once(df: DataFrame) -> DataFrame:
        return (df.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("n"), F.first(F.struct(*order, key)).alias("place")).where("n = 1").select(key, "place"))

    one, two = once(before), once(after)
    old = dense_ids(one.join(two.select(key), key, "left_semi"), "place", 0, "old").withColumnRenamed("place", "place_old")
    new = dense_ids(two.join(one.select(key), key, "left_semi"), "place", 0, "new").withColumnRenamed("place", "place_new")
    shift, along = F.col("new") - F.col("old"), Window.partitionBy("part").orderBy("old")
    rows = (old.join(new, key).withColumn("part", F.floor(F.col("old") / part))
            .withColumn("starts", (~F.lag(shift).over(along).eqNullSafe(shift)).cast("int"))
            .withColumn("run", F.sum("starts").over(along)).checkpoint())
    runs = rows.groupBy("part", "run").agg(F.min("old").alias("old"), F.min("new").alias("new"), F.count(F.lit(1)).alias("size"))
    runs = _highest_before(runs, F.col("new") + F.col("size"), "reach")
    # where no earlier run lies behind this one in the new order, a stretch begins
    begins = F.when(F.col("reach") <= F.col("old"), F.col("old"))
    runs = _highest_before(runs.withColumn("begins", begins), F.col("begins"), "stretch").withColumn(
        "stretch", F.coalesce("begins", "stretch"))
    stay = runs.select("stretch", "part", "run", "old", "new", "size").groupBy("stretch").applyInPandas(
        _staying, "part long, run long")
    return rows.join(stay, ["part", "run"], "left_anti").select(
        key, F.col("place_old")[order[0]].alias("before_position"), F.col("place_new")[order[0]].alias("after_position"))
