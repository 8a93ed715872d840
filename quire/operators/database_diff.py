"""Differences between two databases: tables, columns, types, nullability, keys and rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import compare as C
from quire.sources.databases import Table
from quire.sources.files import table_pairs

DIFFERENCE = "table_name string, change string, column_name string, before_value string, after_value string"


def _shape_changes(name: str, one: Table, two: Table) -> list[tuple]:
    before = {f.name: C.type_name(f.dataType) for f in one.rows.schema}
    after = {f.name: C.type_name(f.dataType) for f in two.rows.schema}
    out = [(name, "column_removed", c, t, None) for c, t in before.items() if c not in after]
    out += [(name, "column_added", c, None, t) for c, t in after.items() if c not in before]
    for c in before.keys() & after.keys():
        facts = {"type": (before[c], after[c]),
                 "nullable": tuple(str(c not in t.required).lower() for t in (one, two)),
                 "key": tuple(str(c in t.keys).lower() for t in (one, two))}
        out += [(name, fact, c, b, a) for fact, (b, a) in facts.items() if b != a]
    return out


def _row_changes(name: str, one: Table, two: Table) -> DataFrame:
    """Counts of inserted, deleted and updated rows, without those that are zero."""
    shared = [c for c in one.rows.columns if c in two.rows.columns]
    before, after = one.rows.select(*shared), two.rows.select(*shared)
    n = F.col("n")
    if one.keys and set(one.keys) <= set(shared):
        rows = C.diff_rows(before, after, C.DiffSpec(keys=list(one.keys))).select("action", F.lit(1).alias("n"))
    else:
        signed = [df.select(F.struct(*[F.col(c).cast(two.rows.schema[c].dataType) for c in shared]).alias("r"),
                            F.lit(sign).alias("n")) for df, sign in ((before, -1), (after, 1))]
        rows = (signed[0].unionByName(signed[1]).groupBy("r").agg(F.sum("n").alias("n")).where(n != 0)
                .select(F.when(n > 0, C.INSERT).otherwise(C.DELETE).alias("action"), F.abs("n").alias("n")))
    action = F.col("action")
    change = (F.when(action == C.INSERT, "inserts").when(action == C.DELETE, "deletes")
              .when(action == C.UPDATE, "updates"))
    none = F.lit(None).cast("string")
    return (rows.groupBy(change.alias("change")).agg(F.sum("n").alias("n")).where("change is not null")
            .select(F.lit(name).alias("table_name"), "change", none.alias("column_name"),
                    none.alias("before_value"), n.cast("string").alias("after_value")))


def diff_databases(spark: SparkSession, one: dict[str, Table], two: dict[str, Table],
                   names: list[str] | None = None) -> DataFrame:
    """One row per difference between two databases; none if they are equal.

    ``names`` chooses the tables: 'a' compares a with a, 'a:b' compares a of the first with
    b of the second.  Without it, tables of equal name are compared.  Rows are compared in
    the shared columns by the first table's key; keys that are null or repeated link no
    rows and count as no change.  Without a shared key, whole rows are compared.
    """
    shapes, counts = [], []
    for a, b in table_pairs(list(one), list(two), names):
        if b is None:
            shapes.append((a, "table_removed", None, None, None))
        elif a is None:
            shapes.append((b, "table_added", None, None, None))
        else:
            shapes += _shape_changes(a, one[a], two[b])
            counts.append(_row_changes(a, one[a], two[b]))
    return reduce(DataFrame.unionByName, counts, spark.createDataFrame(shapes, DIFFERENCE))
