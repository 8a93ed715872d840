"""Renamed columns, found by what the columns hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.functions.cells import cell_text


def _value_counts(df: DataFrame, columns: list[str], side: str) -> DataFrame:
    """How often each column holds each value, as comparison text; nulls don't count."""
    types = {f.name: f.dataType for f in df.schema}
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias(f"{side}_name"), cell_text(F.col(f"`{c}`"), types[c]).alias("value"))
                                for c in columns]))
    return df.select(cells.alias("c")).select("c.*").where("value is not null").groupBy(f"{side}_name", "value").agg(
        F.count(F.lit(1)).alias(side))


def renamed_columns(before: DataFrame, after: DataFrame, least: float = 0.5) -> DataFrame:
    """``before_name, after_name, share`` of every column that kept its content under a new name.

    Only columns whose name the other table lacks are candidates.  The share is the
    number of values that two columns have in common, repeats included, over the number
    of values in the fuller one.  A pair is a rename if its share is at least ``least``
    and above that of every other pair with one of the two, so of two equal columns
    neither is guessed.  The order of rows doesn't matter.

    Values are counted before the tables meet, so a frequent value is one row per column.
    """
    old = [c for c in before.columns if c not in after.columns]
    new = [c for c in after.columns if c not in before.columns]
    if not old or not new:
        return before.sparkSession.createDataFrame([], "before_name string, after_name string, share double")
    b, a = _value_counts(before, old, "before"), _value_counts(after, new, "after")
    common = b.join(a, "value").groupBy("before_name", "after_name").agg(F.sum(F.least("before", "after")).alias("common"))
    size = lambda counts, side: counts.groupBy(f"{side}_name").agg(F.sum(side).alias(side))
    share = (common.join(size(b, "before"), "before_name").join(size(a, "after"), "after_name")
             .withColumn("share", F.col("common") / F.greatest("before", "after")))
    for side in ("before", "after"):  # one row for each pair of columns
        rivals = Window.partitionBy(f"{side}_name")
        share = share.withColumn(f"best_{side}", F.max("share").over(rivals)).withColumn(
            f"tied_{side}", F.sum((F.col("share") == F.col(f"best_{side}")).cast("int")).over(rivals))
    best = (F.col("share") == F.col("best_before")) & (F.col("share") == F.col("best_after"))
    alone = (F.col("tied_before") == 1) & (F.col("tied_after") == 1)
    return share.where(best & alone & (F.col("share") >= least)).select("before_name", "after_name", "share")
