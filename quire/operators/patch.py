"""Applying a cell-level change feed to a table version.

Changes apply one at a time in (changed_at, change_id) order, and an update
checks the old value first, so the outcome depends on order within a key but
never across keys.  Keys without changes pass through untouched; the rows and
changes of changed keys are hash-partitioned by key, sorted into replay order
inside each partition, and replayed in one pass per partition
(``mapInPandas``), so no per-key call overhead and no shuffle of unchanged rows.
"""

from __future__ import annotations

import datetime as dt
import math
import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType, DateType, DoubleType, FloatType, IntegerType, LongType, StringType,
    StructField, StructType,
)

ACTIONS = ("insert", "update", "delete")

# The replay function runs in Python workers; ship this module with it so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _to_text(v, dtype: DataType):
    """A value as comparison text (same forms as ``cell_text``)."""
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return None
    if isinstance(dtype, (IntegerType, LongType)):
        return str(int(v))
    if isinstance(dtype, (DoubleType, FloatType)):
        text = format(Decimal(repr(float(v))), "f")
        return text if "." in text or not math.isfinite(v) else text + ".0"
    if isinstance(dtype, DateType):
        if isinstance(v, (pd.Timestamp, dt.datetime)):
            v = v.date()
        return v.isoformat()
    return str(v)


def _parse(text, dtype: DataType):
    """Comparison text read back as a value; ValueError when it does not parse."""
    if text is None:
        return None
    if isinstance(dtype, (IntegerType, LongType)):
        return int(text)
    if isinstance(dtype, (DoubleType, FloatType)):
        return float(text)
    if isinstance(dtype, DateType):
        return dt.date.fromisoformat(text)
    return text


def _is_null(v) -> bool:
    return v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def _replay_key(kval, rows: list[dict], changes: list[dict], columns, types, force: bool):
    """Replay one key's changes (already in (changed_at, change_id) order) on its rows.

    With ``force`` updates replace values that differ from the old one they name.
    """
    rejects, replaced = [], []
    inserts = [c for c in changes if c["act"] == "insert"]
    events = [c for c in changes if c["act"] != "insert"]
    if inserts:
        events.append({"act": "insert", "changed_at": inserts[0]["changed_at"],
                       "change_id": inserts[0]["change_id"], "all": inserts})
        events.sort(key=lambda e: (e["changed_at"], e["change_id"]))
    for c in events:
        act = c["act"]
        if act == "insert":
            ids = [int(x["change_id"]) for x in c["all"]]
            if rows:
                rejects += [(i, "key_exists") for i in ids]
                continue
            new = {k: None for k in columns}
            for one in c["all"]:
                try:
                    new[one["column_name"]] = _parse(one["new_value"], types[one["column_name"]])
                except ValueError:
                    rejects.append((int(one["change_id"]), "bad_value"))
            rows = [new]
        elif act == "update":
            col, old = c["column_name"], c["old_value"]
            hits = [r for r in rows if force or _to_text(r[col], types[col]) == old]
            if not rows:
                rejects.append((int(c["change_id"]), "missing_key"))
            elif not hits:
                rejects.append((int(c["change_id"]), "old_value_mismatch"))
            else:
                try:
                    value = _parse(c["new_value"], types[col])
                except ValueError:
                    rejects.append((int(c["change_id"]), "bad_value"))
                    continue
                for r in hits:
                    now = _to_text(r[col], types[col])
                    if now != old:
                        replaced.append((int(c["change_id"]), now))
                    r[col] = value
        else:
            if not rows:
                rejects.append((int(c["change_id"]), "missing_key"))
            rows = []
    return rows, rejects, replaced


CHANGE_FIELDS = ["change_id", "act", "column_name", "old_value", "new_value", "changed_at"]


def _replay_partition(key: str, columns: list[str], types: dict[str, DataType], force: bool):
    """Replay every key of a partition.  Rows arrive sorted by key, current rows
    first, then changes in replay order; a key split across Arrow batches is
    carried over to the next batch."""
    out_cols = ["kind", "change_id", "reason", key] + columns

    def frame(records):
        f = pd.DataFrame(records, columns=out_cols)
        for c in [key, "change_id"] + columns:
            t = LongType() if c in (key, "change_id") else types[c]
            if isinstance(t, (IntegerType, LongType)):
                f[c] = pd.array([None if _is_null(v) else int(v) for v in f[c]], dtype="Int64")
            elif isinstance(t, (DoubleType, FloatType)):
                f[c] = pd.array([None if _is_null(v) else float(v) for v in f[c]],
                                dtype="Float64")
        return f

    def finish(kval, group):
        rows = [{key: kval, **{c: (None if _is_null(g[c]) else g[c]) for c in columns}}
                for g in group if g["_kind"] == 0]
        changes = [{f: g[f] for f in CHANGE_FIELDS} for g in group if g["_kind"] == 1]
        rows, rejects, replaced = _replay_key(kval, rows, changes, columns, types, force)
        out = [dict(kind="row", change_id=None, reason=None, **r) for r in rows]
        out += [dict(kind=kind, change_id=i, reason=why, **{key: kval}, **{c: None for c in columns})
                for kind, found in (("reject", rejects), ("overwrite", replaced)) for i, why in found]
        for r in out:
            r[key] = kval
        return out

    def run(batches):
        carry: list[dict] = []
        for batch in batches:
            records = carry + batch.to_dict("records")
            if not records:
                continue
            last = records[-1][key]
            split = len(records)
            while split > 0 and records[split - 1][key] == last:
                split -= 1
            done, carry = records[:split], records[split:]
            out = []
            i = 0
            while i < len(done):
                j = i
                while j < len(done) and done[j][key] == done[i][key]:
                    j += 1
                out += finish(int(done[i][key]), done[i:j])
                i = j
            if out:
                yield frame(out)
        if carry:
            yield frame(finish(int(carry[0][key]), carry))
    return run


def apply_patch(base: DataFrame, changes: DataFrame, key: str,
                columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(patched rows, rejected changes with change_id and reason)."""
    return _patched(base, changes, key, columns, False)[:2]


def overwrite_patch(base: DataFrame, changes: DataFrame, key: str,
                    columns: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(patched rows, rejected changes, overwrites with change_id and the text replaced).

    Works on a table that has moved on: an update sets its column on every row of its key,
    whatever stands there.  It is an overwrite where that differs from the old value it names.
    """
    return _patched(base, changes, key, columns, True)


def _patched(base: DataFrame, changes: DataFrame, key: str, columns: list[str],
             force: bool) -> tuple[DataFrame, DataFrame, DataFrame]:
    types = {f.name: f.dataType for f in base.schema.fields}
    base = base.select(key, *columns)
    act = F.lower(F.trim("action"))
    pre_reason = (F.when(F.col("entry_id").isNull(), F.lit("null_key"))
                  .when(~act.isin(*ACTIONS), F.lit("unknown_action"))
                  .when((act != "delete") & (F.col("column_name").isNull()
                                             | ~F.col("column_name").isin(*columns)),
                        F.lit("unknown_column"))
                  .when((act == "delete") & F.col("column_name").isNotNull()
                        & ~F.col("column_name").isin(*columns), F.lit("unknown_column")))
    tagged = changes.withColumn("act", act).withColumn("pre", pre_reason)
    early_rejects = tagged.where(F.col("pre").isNotNull()).select(
        "change_id", F.col("pre").alias("reason"))
    usable = (tagged.where(F.col("pre").isNull())
              .select(F.col("entry_id").alias("entry_key"), F.col("entry_id").alias(key),
                      "change_id", "act", "column_name", "old_value", "new_value",
                      "changed_at"))
    changed_keys = usable.select(key).distinct()
    untouched = base.join(changed_keys, key, "left_anti")
    touched = base.join(changed_keys, key, "left_semi")
    out_schema = StructType([StructField("kind", StringType()),
                             StructField("change_id", LongType()),
                             StructField("reason", StringType()),
                             StructField(key, LongType())]
                            + [StructField(c, types[c]) for c in columns])
    current = touched.select(key, F.lit(0).alias("_kind"),
                             *[F.lit(None).cast(t).alias(f) for f, t in
                               zip(CHANGE_FIELDS, ["bigint", "string", "string", "string",
                                                   "string", "timestamp"])],
                             *columns)
    feed = usable.select(key, F.lit(1).alias("_kind"), *CHANGE_FIELDS,
                         *[F.lit(None).cast(types[c]).alias(c) for c in columns])
    ordered = (current.unionByName(feed).repartition(key)
               .sortWithinPartitions(key, "_kind", "changed_at", "change_id"))
    replayed = ordered.mapInPandas(_replay_partition(key, columns, types, force), out_schema)
    replayed = replayed.checkpoint(eager=True)
    rows = untouched.unionByName(replayed.where(F.col("kind") == "row").select(key, *columns))
    rejects = early_rejects.unionByName(
        replayed.where(F.col("kind") == "reject").select("change_id", "reason"))
    return rows, rejects, replayed.where(F.col("kind") == "overwrite").select(
        "change_id", F.col("reason").alias("replaced"))
