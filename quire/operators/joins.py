"""Distributed numbering of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def dense_ids(df: DataFrame, order_col, start: int = 0, id_col: str = "id",
              group_cols: list[str] | None = None) -> DataFrame:
    """Number rows start+1, start+2, ... in ``order_col`` order (a column name or a
    list of names), restarting in every group of ``group_cols`` when given.

    Distributed: rows are range-partitioned on (group, order), so even a group
    holding a third of the rows spreads over many partitions; each partition
    numbers its own rows, and only one count per (partition, group) is gathered
    to turn into offsets.  The numbered rows are checkpointed once so partition
    membership is stable between the count and the numbering.
    """
    from quire.session import shared_dir
    shared_dir(df.sparkSession)
    groups = list(group_cols or [])
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    sort_cols = groups + order
    ranged = (df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.row_number().over(
                  Window.partitionBy("_part", *groups).orderBy(*order))))
    ranged = ranged.checkpoint(eager=True)
    w = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
               .select("_part", *groups, "_offset"))
    if not groups:
        offsets = F.broadcast(offsets)
    return (ranged.join(offsets, ["_part", *groups])
            .withColumn(id_col, (F.lit(start) + F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def in_sequence(df: DataFrame, keys: list[str], part: str, order: str, columns: list[str]) -> DataFrame:
    """Number the rows of each key in ``order`` and put the ``columns`` of their neighbours beside them.

    Adds ``_no`` (from 1), ``_before`` and ``_after`` (structs, null at the ends).  ``part``
    is a column that cuts a key's sequence into stretches, such as the day of a time: each
    stretch is ordered for itself, so a key with very many rows is spread over tasks, and
    only one row for each stretch is ordered a second time.
    """
    row = F.struct(*columns)
    inner = Window.partitionBy(*keys, part).orderBy(order)
    outer = Window.partitionBy(*keys).orderBy(part)
    stretches = df.groupBy(*keys, part).agg(
        F.count(F.lit(1)).alias("n"), F.min_by(row, order).alias("first"), F.max_by(row, order).alias("last")).select(
        *keys, part, (F.sum("n").over(outer) - F.col("n")).alias("_start"),
        F.lag("last").over(outer).alias("_last"), F.lead("first").over(outer).alias("_next"))
    return (df.withColumn("_no", F.row_number().over(inner)).withColumn("_before", F.lag(row).over(inner))
            .withColumn("_after", F.lead(row).over(inner)).join(stretches, [*keys, part])
            .withColumn("_no", F.col("_no") + F.col("_start")).withColumn("_before", F.coalesce("_before", "_last"))
            .withColumn("_after", F.coalesce("_after", "_next")).drop("_start", "_last", "_next"))
