"""Table comparison: keyed diffs, cell changes, summaries, three-way diff and
merge, patches and schema changes, all as distributed DataFrame operations.

Alignment never collects a table: each side is reduced per key with
``groupBy(key).agg(count, first(row))`` (combined map-side, so a key repeated
many times is one row before the shuffle) and the sides meet in one
``full_outer`` join on the key.  Keys that are null or repeated are reported
in classes of their own instead of being linked arbitrarily.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType
from pyspark.sql.window import Window

from quire.functions.cells import cell_text

INSERT, DELETE, UPDATE = "+++", "---", "->"
AMBIGUOUS, NULL_KEY, ADDED_ONLY = "ambiguous", "null_key", "+"
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
ACTION_NAMES = {"insert": INSERT, "delete": DELETE, "update": UPDATE}


def _no_names() -> Column:
    return F.array().cast("array<string>")


@dataclass
class CellRules:
    """How two cells compare.  Default: by type, null equal only to null."""
    ignore_case: bool = False
    ignore_space: bool = False
    eps: float = 0.0

    @property
    def typed(self) -> bool:
        return not (self.ignore_case or self.ignore_space or self.eps > 0)

    def equal(self, x: Column, y: Column, dtype: DataType) -> Column:
        if self.typed:
            return x.eqNullSafe(y)
        tx, ty = cell_text(x, dtype), cell_text(y, dtype)
        nx, ny = tx, ty
        if self.ignore_space:
            nx = F.regexp_replace(nx, r"^\s+|\s+$", "")
            ny = F.regexp_replace(ny, r"^\s+|\s+$", "")
        if self.ignore_case:
            nx, ny = F.lower(nx), F.lower(ny)
        same = nx == ny
        if self.eps > 0:
            dx, dy = (F.when(F.trim(t).rlike(PLAIN_NUMBER), F.trim(t).try_cast("double")) for t in (tx, ty))
            same = same | (dx.isNotNull() & dy.isNotNull() & (F.abs(dx - dy) < self.eps))
        return (x.isNull() & y.isNull()) | (x.isNotNull() & y.isNotNull() & F.coalesce(
            same, F.lit(False)))


@dataclass
class DiffSpec:
    """What to compare: key columns (before names), compared columns in order,
    an optional key rename for the after side, and cell rules."""
    keys: list[str]
    columns: list[str] | None = None
    ignore: list[str] = field(default_factory=list)
    key_map: dict[str, str] | None = None
    rules: CellRules = field(default_factory=CellRules)
    added_columns: bool = False


def _types(df: DataFrame) -> dict[str, DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def validate_keys(before: DataFrame, after: DataFrame, keys: list[str],
                  key_map: dict[str, str] | None = None) -> None:
    """Every key column must exist on its side; raise otherwise."""
    key_map = key_map or {}
    for k in keys:
        if k not in before.columns:
            raise ValueError(f"key column {k!r} missing from the first table")
        if key_map.get(k, k) not in after.columns:
            raise ValueError(f"key column {key_map.get(k, k)!r} missing from the second table")


def _prepare(before: DataFrame, after: DataFrame, spec: DiffSpec):
    validate_keys(before, after, spec.keys, spec.key_map)
    for k, v in (spec.key_map or {}).items():
        if v != k:
            after = after.withColumnRenamed(v, k)
    cols = spec.columns
    if cols is None:
        cols = [c for c in before.columns if c not in spec.keys]
    cols = [c for c in cols if c not in spec.ignore and c in after.columns]
    extra = []
    if spec.added_columns:
        extra = [c for c in after.columns
                 if c not in before.columns and c not in spec.keys and c not in spec.ignore]
    return before, after, cols, extra


def _key_ok(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def per_key(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Rows with a non-null key reduced to (key, n, first row)."""
    return (df.where(_key_ok(keys)).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.first(F.struct(*cols)).alias("r")))


def null_key_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.where(~_key_ok(keys))


def align(before: DataFrame, after: DataFrame, spec: DiffSpec) -> tuple[DataFrame, dict]:
    """Per non-null key: counts and rows of both sides, action and changed columns."""
    before, after, cols, extra = _prepare(before, after, spec)
    tb, ta = _types(before), _types(after)
    b = per_key(before, spec.keys, cols).withColumnRenamed("n", "nb").withColumnRenamed("r", "b")
    a = per_key(after, spec.keys, cols + extra).withColumnRenamed("n", "na") \
        .withColumnRenamed("r", "a")
    j = b.join(a, spec.keys, "full_outer")
    diff_flags = [F.when(~spec.rules.equal(F.col("b")[c], F.col("a")[c], tb[c]), F.lit(c))
                  for c in cols]
    extra_flags = [F.when(F.col("a")[c].isNotNull(), F.lit(c)) for c in extra]
    changed = F.filter(F.array(*diff_flags, *extra_flags), lambda x: x.isNotNull()) \
        if (diff_flags or extra_flags) else _no_names()
    nb, na = F.coalesce("nb", F.lit(0)), F.coalesce("na", F.lit(0))
    core_changed = F.filter(F.array(*diff_flags), lambda x: x.isNotNull()) \
        if diff_flags else _no_names()
    j = j.withColumn("_changed", changed).withColumn(
        "action",
        F.when((nb > 1) | (na > 1), F.lit(AMBIGUOUS))
        .when(nb == 0, F.lit(INSERT))
        .when(na == 0, F.lit(DELETE))
        .when(F.size(core_changed) > 0, F.lit(UPDATE))
        .when(F.size("_changed") > 0, F.lit(ADDED_ONLY)))
    info = {"before": before, "after": after, "cols": cols, "extra": extra,
            "types": {**tb, **{c: ta[c] for c in extra}}}
    return j, info


def diff_rows(before: DataFrame, after: DataFrame, spec: DiffSpec) -> DataFrame:
    """Keyed row diff: '+++', '---', '->' (and '+' for added-column changes) per key,
    'ambiguous' per repeated key, 'null_key' per row with a null key."""
    j, info = align(before, after, spec)
    keyed = (j.where(F.col("action").isNotNull())
             .select(*spec.keys, "action",
                     F.when(F.col("action").isin(UPDATE, ADDED_ONLY), F.col("_changed"))
                     .otherwise(_no_names()).alias("changed_columns")))
    nulls = [null_key_rows(df, spec.keys).select(
        *[F.col(k) for k in spec.keys], F.lit(NULL_KEY).alias("action"),
        _no_names().alias("changed_columns")) for df in (info["before"], info["after"])]
    return keyed.unionByName(nulls[0]).unionByName(nulls[1])


def diff_cells(before: DataFrame, after: DataFrame, spec: DiffSpec) -> DataFrame:
    """One row per changed cell of an updated key, values as text."""
    j, info = align(before, after, spec)
    t = info["types"]
    cells = [F.when(~spec.rules.equal(F.col("b")[c], F.col("a")[c], t[c]), F.struct(
        F.lit(c).alias("column_name"), cell_text(F.col("b")[c], t[c]).alias("before_value"),
        cell_text(F.col("a")[c], t[c]).alias("after_value"))) for c in info["cols"]]
    return (j.where(F.col("action") == UPDATE)
            .select(*spec.keys, F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull()))
                    .alias("c"))
            .select(*spec.keys, "c.column_name", "c.before_value", "c.after_value"))


def diff_summary(before: DataFrame, after: DataFrame, spec: DiffSpec) -> DataFrame:
    """Sizes and change counts of a keyed diff in one row."""
    j, info = align(before, after, spec)
    act = F.col("action")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    keyed = j.agg(
        F.sum(F.coalesce("nb", F.lit(0))).cast("bigint").alias("kb"),
        F.sum(F.coalesce("na", F.lit(0))).cast("bigint").alias("ka"),
        count_if(act == INSERT).alias("inserts"),
        count_if(act == DELETE).alias("deletes"),
        count_if(act == UPDATE).alias("updates"),
        count_if(act == AMBIGUOUS).alias("ambiguous_keys"),
        count_if(act.isNull() | (act == ADDED_ONLY)).alias("unchanged"),
        F.sum(F.when(act == UPDATE, F.size(F.filter(
            "_changed", lambda x: ~x.isin(info["extra"]) if info["extra"] else F.lit(True))))
            .otherwise(0)).cast("bigint").alias("cells_changed"))
    xb = null_key_rows(info["before"], spec.keys).count()
    xa = null_key_rows(info["after"], spec.keys).count()
    s = keyed.withColumn("xb", F.lit(xb).cast("bigint")).withColumn(
        "xa", F.lit(xa).cast("bigint"))
    return s.select(
        (F.coalesce("kb", F.lit(0)) + F.col("xb")).alias("rows_before"),
        (F.coalesce("ka", F.lit(0)) + F.col("xa")).alias("rows_after"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
          ("inserts", "deletes", "updates", "ambiguous_keys")],
        (F.col("xb") + F.col("xa")).alias("null_key_rows"),
        F.coalesce("unchanged", F.lit(0)).cast("bigint").alias("unchanged"),
        F.coalesce("cells_changed", F.lit(0)).cast("bigint").alias("cells_changed"),
    ).withColumn("different", (F.col("inserts") + F.col("deletes") + F.col("updates")
                               + F.col("ambiguous_keys") + F.col("null_key_rows")) > 0)


def select_actions(diff: DataFrame, allowed: list[str]) -> DataFrame:
    """Keep the allowed kinds ('insert', 'delete', 'update'); 'ambiguous' and
    'null_key' rows always stay."""
    keep = [ACTION_NAMES[a] for a in allowed] + [AMBIGUOUS, NULL_KEY]
    return diff.where(F.col("action").isin(keep))


def diff_kth_occurrence(before: DataFrame, after: DataFrame, spec: DiffSpec,
                        order: list[str]) -> DataFrame:
    """Keyed diff linking the k-th row of a repeated key to the k-th on the other
    side; k counts rows per key in ``order`` then compared-column order, nulls first.
    The numbering is distributed (``dense_ids`` per key), so a key repeated many
    times is spread over many tasks."""
    before, after, cols, _ = _prepare(before, after, spec)

    from quire.operators.joins import dense_ids

    def numbered(df):
        # sort keys with nulls first: (is-not-null flag, value) per column
        keyed = df.where(_key_ok(spec.keys))
        flags = []
        for i, c in enumerate(order + cols):
            keyed = keyed.withColumn(f"_o{i}", F.struct(F.col(c).isNotNull().alias("x"),
                                                        F.col(c).alias("v")))
            flags.append(f"_o{i}")
        return (dense_ids(keyed, flags, 0, "k", group_cols=spec.keys)
                .withColumn("k", F.col("k").cast("int")).drop(*flags))

    keyed = DiffSpec(keys=spec.keys + ["k"], columns=cols, rules=spec.rules)
    d = diff_rows(numbered(before), numbered(after), keyed)
    d = d.where(F.col("action") != NULL_KEY)
    nulls = [null_key_rows(df, spec.keys).select(
        *spec.keys, F.lit(None).cast("int").alias("k"), F.lit(NULL_KEY).alias("action"),
        _no_names().alias("changed_columns")) for df in (before, after)]
    return (d.select(*spec.keys, "k", "action", "changed_columns")
            .unionByName(nulls[0]).unionByName(nulls[1]))


# ---- three-way -------------------------------------------------------------------

def _three(parent, local, remote, keys, cols):
    sides = {}
    for name, df in (("p", parent), ("l", local), ("r", remote)):
        sides[name] = per_key(df, keys, cols).withColumnRenamed("n", "n" + name) \
            .withColumnRenamed("r", name)
    j = sides["p"].join(sides["l"], keys, "full_outer").join(sides["r"], keys, "full_outer")
    for s in ("p", "l", "r"):
        j = j.withColumn("n" + s, F.coalesce("n" + s, F.lit(0)))
    repeated = (F.col("np") > 1) | (F.col("nl") > 1) | (F.col("nr") > 1)
    return j.withColumn("_repeated", repeated)


def diff_three_way(parent: DataFrame, local: DataFrame, remote: DataFrame,
                   keys: list[str], cols: list[str], rules: CellRules | None = None) -> DataFrame:
    """Per cell of keys in all three versions: which side changed it ('local',
    'remote', 'same', 'conflict'); per key missing somewhere: a row-level outcome."""
    rules = rules or CellRules()
    t = _types(parent)
    j = _three(parent, local, remote, keys, cols).where(~F.col("_repeated"))
    inp, inl, inr = F.col("np") == 1, F.col("nl") == 1, F.col("nr") == 1
    row_outcome = (F.when(~inp & inl & inr, "added_both").when(~inp & inl, "added_local")
                   .when(~inp & inr, "added_remote").when(inp & ~inl & ~inr, "deleted_both")
                   .when(inp & ~inl, "deleted_local").when(inp & ~inr, "deleted_remote"))
    null_s = F.lit(None).cast("string")
    rows = (j.where(~(inp & inl & inr))
            .select(*keys, null_s.alias("column_name"), row_outcome.alias("outcome"),
                    null_s.alias("parent_value"), null_s.alias("local_value"),
                    null_s.alias("remote_value")))

    def cell(c):
        p, l, r = F.col("p")[c], F.col("l")[c], F.col("r")[c]
        lc, rc = ~rules.equal(l, p, t[c]), ~rules.equal(r, p, t[c])
        outcome = (F.when(lc & rc & rules.equal(l, r, t[c]), "same")
                   .when(lc & rc, "conflict").when(lc, "local").when(rc, "remote"))
        return F.when(lc | rc, F.struct(
            F.lit(c).alias("column_name"), outcome.alias("outcome"),
            cell_text(p, t[c]).alias("parent_value"), cell_text(l, t[c]).alias("local_value"),
            cell_text(r, t[c]).alias("remote_value")))

    cells = (j.where(inp & inl & inr)
             .select(*keys, F.explode(F.filter(F.array(*[cell(c) for c in cols]),
                                               lambda x: x.isNotNull())).alias("c"))
             .select(*keys, "c.*"))
    return cells.unionByName(rows)


def merge_three_way(parent: DataFrame, local: DataFrame, remote: DataFrame,
                    keys: list[str], cols: list[str],
                    rules: CellRules | None = None) -> tuple[DataFrame, DataFrame]:
    """Three-way merge: (merged rows, conflicts and left-out keys).

    Keys in all three take per cell the local value when remote equals parent,
    the remote value when local equals parent, else local (conflicts listed).
    Keys deleted on either side are dropped; keys new on a side stay.  Keys
    null or repeated in some version are left out and listed.
    """
    rules = rules or CellRules()
    t = _types(parent)
    j = _three(parent, local, remote, keys, cols)
    ok = j.where(~F.col("_repeated"))
    inp, inl, inr = F.col("np") == 1, F.col("nl") == 1, F.col("nr") == 1

    def merged_cell(c):
        p, l, r = F.col("p")[c], F.col("l")[c], F.col("r")[c]
        both = F.when(rules.equal(r, p, t[c]), l).when(rules.equal(l, p, t[c]), r).otherwise(l)
        return (F.when(inp & inl & inr, both).when(~inp & inl, l).otherwise(r)).alias(c)

    merged = (ok.where((inp & inl & inr) | (~inp & (inl | inr)))
              .select(*keys, *[merged_cell(c) for c in cols]))

    def conflict(c):
        p, l, r = F.col("p")[c], F.col("l")[c], F.col("r")[c]
        in_all = inp & inl & inr & ~rules.equal(l, p, t[c]) & ~rules.equal(r, p, t[c]) \
            & ~rules.equal(l, r, t[c])
        added = ~inp & inl & inr & ~rules.equal(l, r, t[c])
        return F.when(in_all | added, F.struct(
            F.lit(c).alias("column_name"),
            F.when(inp, cell_text(p, t[c])).alias("parent_value"),
            cell_text(l, t[c]).alias("local_value"), cell_text(r, t[c]).alias("remote_value")))

    cells = (ok.select(*keys, F.explode(F.filter(F.array(*[conflict(c) for c in cols]),
                                                 lambda x: x.isNotNull())).alias("c"))
             .select(*keys, "c.*"))
    null_s = F.lit(None).cast("string")
    left_out = j.where(F.col("_repeated")).select(
        *keys, *[null_s.alias(c) for c in
                 ("column_name", "parent_value", "local_value", "remote_value")])
    null_rows = [null_key_rows(df, keys).select(
        *keys, *[null_s.alias(c) for c in
                 ("column_name", "parent_value", "local_value", "remote_value")])
        for df in (parent, local, remote)]
    conflicts = reduce(lambda a, b: a.unionByName(b), [cells, left_out] + null_rows)
    return merged, conflicts


# ---- key and column profiles ---------------------------------------------------

def key_quality(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Per side: rows, distinct and null keys, top frequency, rows unique on both."""
    cb = before.where(_key_ok(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("nb"))
    ca = after.where(_key_ok(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("na"))
    j = cb.join(ca, keys, "full_outer")
    uniq = (F.col("nb") == 1) & (F.col("na") == 1)
    agg = j.agg(
        F.count("nb").alias("db"), F.count("na").alias("da"),
        F.max("nb").alias("tb"), F.max("na").alias("ta"),
        F.sum(F.when(uniq, 1).otherwise(0)).alias("u"))
    rb, xb = before.agg(F.count(F.lit(1)), F.count(F.when(~_key_ok(keys), 1))).first()
    ra, xa = after.agg(F.count(F.lit(1)), F.count(F.when(~_key_ok(keys), 1))).first()
    s = agg.select("*", *[F.lit(v).cast("bigint").alias(n) for n, v in
                          (("rb", rb), ("xb", xb), ("ra", ra), ("xa", xa))])
    sides = F.explode(F.array(
        F.struct(F.lit("before").alias("side"), F.col("rb").alias("rows"),
                 F.col("db").alias("distinct_keys"), F.col("xb").alias("null_key_rows"),
                 F.col("tb").alias("top_frequency"), F.col("u").alias("unique_on_both")),
        F.struct(F.lit("after").alias("side"), F.col("ra").alias("rows"),
                 F.col("da").alias("distinct_keys"), F.col("xa").alias("null_key_rows"),
                 F.col("ta").alias("top_frequency"), F.col("u").alias("unique_on_both"))))
    out = s.select(sides.alias("x")).select("x.*")
    return out.select(
        "side", F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        F.col("null_key_rows").cast("bigint").alias("null_key_rows"),
        F.coalesce("top_frequency", F.lit(0)).cast("bigint").alias("top_frequency"),
        F.coalesce("unique_on_both", F.lit(0)).cast("bigint").alias("unique_on_both"),
        F.when(F.col("rows") > 0, F.coalesce("unique_on_both", F.lit(0)) / F.col("rows"))
        .alias("key_quality"),
        ((F.col("null_key_rows") == 0) & (F.coalesce("top_frequency", F.lit(0)) <= 1))
        .alias("key_ok"))


def column_cardinality(sides: dict[str, DataFrame], columns: list[str], top: int = 5,
                       approx_rsd: float | None = None) -> DataFrame:
    """Distinct non-null values per column and side, ranked (ties in column order);
    the ``top`` ranked columns are key candidates.  With ``approx_rsd`` the counts
    are HyperLogLog estimates of that relative error."""
    if approx_rsd:
        return _approx_cardinality(sides, columns, approx_rsd)
    frames = []
    for side, df in sides.items():
        counts = df.agg(*[F.count_distinct(c).alias(c) for c in columns])
        frames.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(side).alias("side"), F.lit(c).alias("column_name"),
                     F.lit(i).alias("_ord"), F.col(c).cast("bigint").alias("distinct_values"))
            for i, c in enumerate(columns)])).alias("x")).select("x.*"))
    allc = reduce(lambda a, b: a.unionByName(b), frames)
    w = Window.partitionBy("side").orderBy(F.col("distinct_values").desc(), F.col("_ord"))
    return allc.select("side", "column_name", "distinct_values",
                       F.row_number().over(w).cast("int").alias("rank")) \
        .withColumn("candidate", F.col("rank") <= top)


def _approx_cardinality(sides: dict[str, DataFrame], columns: list[str],
                        rsd: float) -> DataFrame:
    """One HyperLogLog sketch per (side, column): the tables are unpivoted to
    (side, column, value text) rows inside the scan stage and aggregated once,
    so each sketch is a small per-group buffer combined map-side."""
    long = reduce(lambda a, b: a.unionByName(b), [
        df.select(F.explode(F.array(*[
            F.struct(F.lit(side).alias("side"), F.lit(c).alias("column_name"),
                     F.col(c).cast("string").alias("v")) for c in columns])).alias("x"))
        .select("x.*") for side, df in sides.items()])
    return (long.groupBy("side", "column_name")
            .agg(F.approx_count_distinct("v", rsd).cast("double")
                 .alias("distinct_values_estimate")))


# ---- schema --------------------------------------------------------------------

def type_name(dtype: DataType) -> str:
    return dtype.simpleString().upper()


def _moved(before_order: list[str], after_order: list[str]) -> list[str]:
    """Fewest columns whose removal leaves the rest in the same relative order on
    both sides; among equally small sets, the one of the latest columns."""
    pos = {c: i for i, c in enumerate(after_order)}
    seq = [pos[c] for c in before_order]
    n = len(seq)
    # best[i] = longest increasing run of seq starting at i, preferring earlier columns
    best: list[tuple[int, tuple]] = [(0, ())] * n
    for i in range(n - 1, -1, -1):
        cand = (1, (i,))
        for j in range(i + 1, n):
            if seq[j] > seq[i]:
                ln, kept = best[j]
                if ln + 1 > cand[0] or (ln + 1 == cand[0] and (i,) + kept < cand[1]):
                    cand = (ln + 1, (i,) + kept)
        best[i] = cand
    keep = max(best, key=lambda x: (x[0], [-k for k in x[1]]), default=(0, ()))
    kept = set(keep[1])
    return [before_order[i] for i in range(n) if i not in kept]


def schema_diff(before: StructType, after: StructType,
                renames: dict[str, str] | None = None) -> list[tuple]:
    """Column changes between two schemas: renamed, removed, added, retyped, moved."""
    renames = renames or {}
    bt = {f.name: f.dataType for f in before.fields}
    at = {f.name: f.dataType for f in after.fields}
    out = []
    for old, new in renames.items():
        if old in bt and new in at:
            out.append(("renamed", old, new, type_name(bt[old]), type_name(at[new])))
    as_after = {c: renames.get(c, c) for c in bt}
    renamed_after = set(renames.values())
    for c in bt:
        if as_after[c] not in at:
            out.append(("removed", c, None, type_name(bt[c]), None))
    for c in at:
        if c not in bt and c not in renamed_after:
            out.append(("added", None, c, None, type_name(at[c])))
    shared = [c for c in bt if as_after[c] in at]
    for c in shared:
        if c not in renames and bt[c] != at[c]:
            out.append(("retyped", c, c, type_name(bt[c]), type_name(at[c])))
    after_names = [f.name for f in after.fields]
    inverse = {as_after[c]: c for c in shared}
    b_order = shared
    a_order = [inverse[c] for c in after_names if c in inverse]
    for c in _moved(b_order, a_order):
        out.append(("moved", c, as_after[c], type_name(bt[c]), type_name(at[as_after[c]])))
    return out


SCHEMA_DIFF_COLUMNS = ("change string, before_name string, after_name string, "
                       "before_type string, after_type string")


def patch_schema(df: DataFrame, changes: list[tuple]) -> DataFrame:
    """Apply column changes in order: ('add', name, type), ('drop', name),
    ('rename', old, new), ('retype', name, type), ('move', name, index)."""
    for ch in changes:
        op = ch[0]
        if op == "add":
            df = df.withColumn(ch[1], F.lit(None).cast(ch[2]))
        elif op == "drop":
            df = df.drop(ch[1])
        elif op == "rename":
            df = df.withColumnRenamed(ch[1], ch[2])
        elif op == "retype":
            df = df.withColumn(ch[1], F.col(ch[1]).cast(ch[2]))
        elif op == "move":
            cols = [c for c in df.columns if c != ch[1]]
            cols.insert(ch[2], ch[1])
            df = df.select(*cols)
        else:
            raise ValueError(f"unknown column change {op!r}")
    return df


# ---- whole tables ----------------------------------------------------------------

def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Equal as multisets of rows (nulls equal nulls, repeats counted)."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def tables_equal(a: DataFrame, b: DataFrame) -> tuple[bool, bool, bool]:
    """(same columns ignoring order, same column order too, same rows)."""
    fa = [(f.name, f.dataType) for f in a.schema.fields]
    fb = [(f.name, f.dataType) for f in b.schema.fields]
    same_cols = sorted(fa, key=lambda x: x[0]) == sorted(fb, key=lambda x: x[0])
    same_order = same_cols and fa == fb
    rows = same_cols and same_rows(a, b.select(*a.columns))
    return same_cols, same_order, rows


def trim_blank(df: DataFrame) -> DataFrame:
    """Drop rows null in every column, then columns null in every row."""
    any_value = reduce(lambda x, y: x | y, [F.col(c).isNotNull() for c in df.columns])
    kept = df.where(any_value)
    counts = kept.agg(*[F.count(c).alias(c) for c in df.columns]).first()
    return kept.select(*[c for c in df.columns if counts[c] > 0])


def context_rows(diff: DataFrame, before: DataFrame, after: DataFrame, key: str,
                 context: int = 1) -> DataFrame:
    """Changed keys with ``context`` unchanged neighbours on each side in key
    order and '...' gap rows between shown keys that are not adjacent."""
    from quire.operators.joins import dense_ids
    keys = (before.select(key).unionByName(after.select(key))
            .where(F.col(key).isNotNull()).distinct())
    seq = dense_ids(keys, key, 0, "_pos")
    changed = diff.where(F.col(key).isNotNull()).select(key, "action")
    marked = seq.join(changed, key, "left")
    near = (marked.where(F.col("action").isNotNull())
            .select(F.explode(F.sequence(F.col("_pos") - context, F.col("_pos") + context))
                    .alias("_pos")).distinct())
    shown = marked.join(near, "_pos", "left_semi")
    ranked = dense_ids(shown, "_pos", 0, "_rank")
    prev = ranked.select((F.col("_rank") + 1).alias("_rank"), F.col("_pos").alias("_prev"))
    with_prev = ranked.join(prev, "_rank", "left")
    items = with_prev.select(
        (F.col("_pos") * 2 + 1).alias("_order"), key,
        F.coalesce("action", F.lit("")).alias("action"))
    gaps = with_prev.where(F.col("_prev").isNotNull() & (F.col("_pos") - F.col("_prev") > 1)) \
        .select((F.col("_pos") * 2).alias("_order"), F.lit(None).cast(
            seq.schema[key].dataType).alias(key), F.lit("...").alias("action"))
    out = dense_ids(items.unionByName(gaps), "_order", 0, "seq")
    return out.select("seq", key, "action")


def changed_columns_view(column_order: list[str], key: str, changed: set[str],
                         neighbours: int = 1) -> list[tuple[int, str, str]]:
    """Columns worth showing: the key, changed columns and their neighbours
    ('key' over 'changed' over 'neighbour'), with 1-based positions."""
    reasons: dict[str, str] = {}
    for i, c in enumerate(column_order):
        if c in changed:
            lo, hi = max(0, i - neighbours), min(len(column_order), i + neighbours + 1)
            for j in range(lo, hi):
                reasons.setdefault(column_order[j], "neighbour")
    for c in changed:
        reasons[c] = "changed"
    reasons[key] = "key"
    return [(i + 1, c, reasons[c]) for i, c in enumerate(column_order) if c in reasons]


def diff_collections(one: dict[str, DataFrame], two: dict[str, DataFrame],
                     spec: DiffSpec) -> DataFrame:
    """Tables added, removed, changed or the same between two collections, with the
    keyed diff counts of shared tables."""
    spark = next(iter({**one, **two}.values())).sparkSession
    rows = []
    for name in sorted(set(one) | set(two)):
        if name not in two:
            rows.append((name, "removed", None, None, None))
        elif name not in one:
            rows.append((name, "added", None, None, None))
        else:
            s = diff_summary(one[name], two[name], spec).first()
            rows.append((name, "changed" if s["different"] else "same",
                         s["inserts"], s["deletes"], s["updates"]))
    return spark.createDataFrame(rows, "table_name string, status string, inserts bigint, "
                                       "deletes bigint, updates bigint")


def diff_nested_authors(works: DataFrame) -> DataFrame:
    """Author lists of the first and latest delivery of each work, compared
    position by position.  First and latest are picked with ``min_by``/``max_by``,
    which combine map-side, so a work delivered many times costs one row."""
    key = F.trim(F.lower("doi"))
    order = F.struct("fetched_at", "record_id")
    empty = F.array().cast(works.schema["authors"].dataType)
    g = (works.where(F.col("doi").isNotNull())
         .groupBy(key.alias("doi"))
         .agg(F.count(F.lit(1)).alias("n"),
              F.min_by("authors", order).alias("b"), F.max_by("authors", order).alias("a"))
         .where(F.col("n") >= 2))

    def side(col, tag):
        return (g.select("doi", F.posexplode(F.coalesce(col, empty)).alias("pos", "x"))
                .select("doi", (F.col("pos") + 1).cast("int").alias("position"),
                        F.struct(F.col("x.given").alias("given"),
                                 F.col("x.family").alias("family"),
                                 F.col("x.orcid").alias("orcid"),
                                 F.col("x.sequence").alias("sequence"),
                                 F.transform("x.affiliation", lambda y: y["name"])
                                 .alias("affiliations")).alias(tag)))

    j = side(F.col("b"), "before").join(side(F.col("a"), "after"), ["doi", "position"],
                                        "full_outer")

    def name(s):
        return F.when(F.col(s).isNotNull(), F.concat(
            F.coalesce(F.col(s)["given"], F.lit("")), F.lit(" "),
            F.coalesce(F.col(s)["family"], F.lit(""))))

    action = (F.when(F.col("before").isNull(), F.lit(INSERT))
              .when(F.col("after").isNull(), F.lit(DELETE))
              .when(~F.col("before").eqNullSafe(F.col("after")), F.lit(UPDATE)))
    return (j.select("doi", "position", action.alias("action"),
                     name("before").alias("before_name"), name("after").alias("after_name"))
            .where(F.col("action").isNotNull()))


# ---- keyless alignment ------------------------------------------

def _with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Stable row ids: the ids are assigned once and the rows checkpointed."""
    return df.withColumn(name, F.monotonically_increasing_id()).checkpoint(eager=True)


def keyless_passes(candidates: list[str]) -> list[list[str]]:
    """Column subsets tried in turn, from strict to loose (``candidates`` is ordered most
    distinctive first): all columns, all but one, the most distinctive columns with one
    fewer each time, the same without the most distinctive one, pairs of neighbours, and
    every column alone.  No column is needed to link rows, and the number of passes grows
    with the number of columns."""
    n = len(candidates)
    passes = [candidates, *[candidates[:i] + candidates[i + 1:] for i in reversed(range(n))]]
    for size in range(n - 2, 1, -1):
        passes += [candidates[:size], candidates[1:size + 1]]
    passes += [candidates[i:i + 2] for i in range(n - 1)] + [[c] for c in candidates]
    return [list(p) for p in dict.fromkeys(map(tuple, passes)) if p]


def _pass_keys(rows: DataFrame, passes: dict[int, list[str]]) -> DataFrame:
    """One row per row and pass: the pass number and a 128-bit hash of the values that the pass
    compares.  Values with too many nulls to tell rows apart have none."""
    def value(c):
        nested = isinstance(rows.schema[c].dataType, (ArrayType, StructType))
        return F.to_json(F.struct(c)) if nested else F.col(c)

    def key(no, subset):
        there = sum((F.col(c).isNotNull().cast("int") for c in subset), F.lit(0)) >= min(3, len(subset))
        # the hash functions pass over nulls, so the places of nulls are hashed as well
        cells = [F.concat(*[F.col(c).isNull().cast("string") for c in subset]), *map(value, subset)]
        return F.when(there, F.struct(F.lit(no).alias("pass_no"), F.xxhash64(*cells).alias("_k1"),
                                      F.xxhash64(F.lit(1), *cells).alias("_k2")))

    keys = F.array(*[key(no, subset) for no, subset in passes.items()])
    return rows.select("_old", "_id", F.explode(keys).alias("_k")).where("_k IS NOT NULL").select("_old", "_id", "_k.*")


def _unique_on_both(keys: DataFrame) -> DataFrame:
    """Pairs of rows whose values in a pass occur once on each side."""
    old = F.col("_old")
    return (keys.groupBy("pass_no", "_k1", "_k2")
            .agg(F.count_if(old).alias("nb"), F.count_if(~old).alias("na"),
                 F.min(F.when(old, F.col("_id"))).alias("_bid"), F.min(F.when(~old, F.col("_id"))).alias("_aid"))
            .where("nb = 1 AND na = 1").drop("nb", "na"))


def _link_passes(keys: DataFrame, n_passes: int) -> DataFrame:
    """Pairs that successive passes link, where every pass leaves out the rows linked before it.

    All passes are tried at once, first on all rows, then without the rows that an earlier
    pass linked in the last trial, until nothing changes.  The n-th trial is right for the
    first n passes at least, so the pairs are those of one pass after the other.
    """
    links = None
    for _ in range(n_passes):
        left = keys
        if links is not None:
            taken = links.select(F.explode(F.array(
                F.struct(F.lit(True).alias("_old"), F.col("_bid").alias("_id"), "pass_no"),
                F.struct(F.lit(False).alias("_old"), F.col("_aid").alias("_id"), "pass_no"))).alias("r"))
            taken = taken.groupBy("r._old", "r._id").agg(F.min("r.pass_no").alias("_taken"))
            left = keys.join(taken, ["_old", "_id"], "left").where("_taken IS NULL OR _taken >= pass_no")
        found = _unique_on_both(left).select("pass_no", "_bid", "_aid").checkpoint(eager=True)
        if links is not None:
            both = links.withColumn("n", F.lit(1)).union(found.withColumn("n", F.lit(-1)))
            if both.groupBy("pass_no", "_bid", "_aid").agg(F.sum("n").alias("n")).where("n != 0").isEmpty():
                break
        links = found
    return links


def diff_keyless(before: DataFrame, after: DataFrame, columns: list[str],
                 rules: CellRules | None = None) -> DataFrame:
    """Align two versions without a key and diff the linked rows.

    Columns are ordered by distinct values on the poorer side.  Each pass links rows whose values in one subset
    of them occur exactly once on each side among rows not yet linked; values of one or
    two columns must occur once among all rows, as the last rows left over often share
    a common value by chance.  Passes with about as many columns run together, and the rows
    they link leave the pool.  Linked rows that differ give '->' with their
    changed columns; rows never linked give '---' or '+++'.  Unchanged linked
    rows give no row.
    """
    rules = rules or CellRules()
    t = _types(before)
    distinct: dict[str, int] = {}
    for r in column_cardinality({"b": before, "a": after}, columns).collect():
        distinct[r.column_name] = min(distinct.get(r.column_name, r.distinct_values),
                                      r.distinct_values)
    order = {c: i for i, c in enumerate(columns)}
    candidates = sorted(columns, key=lambda c: (-distinct[c], order[c]))
    b0 = _with_row_ids(before.select(*columns), "_bid")
    a0 = _with_row_ids(after.select(*columns), "_aid")
    # a column with one value tells no rows apart, so it links only by itself
    telling = [c for c in candidates if distinct[c] > 1]
    passes = dict(enumerate(keyless_passes(telling) + [[c] for c in candidates if c not in telling], start=1))
    everything = (b0.select(F.lit(True).alias("_old"), F.col("_bid").alias("_id"), *candidates)
                  .union(a0.select(F.lit(False), "_aid", *candidates)))
    pool, links = everything, []

    def together(no):
        return "few" if len(passes[no]) <= 2 else min(len(telling) - len(passes[no]), 2)

    for size, numbers in groupby(passes, together):
        group = {no: passes[no] for no in numbers}
        keys = _pass_keys(pool, group)
        if size == "few":
            once = _unique_on_both(_pass_keys(everything, group)).select("pass_no", "_k1", "_k2")
            keys = keys.join(once, ["pass_no", "_k1", "_k2"], "left_semi")
        linked = _link_passes(keys.checkpoint(eager=True) if len(group) > 1 else keys, len(group))
        links.append(linked)
        taken = linked.select(F.lit(True).alias("_old"), F.col("_bid").alias("_id")).union(linked.select(F.lit(False), "_aid"))
        pool = pool.join(taken, ["_old", "_id"], "left_anti").checkpoint(eager=True)
        if pool.select("_old").distinct().count() < 2:
            break
    b, a = (pool.where(F.col("_old") == old).select(F.col("_id").alias(i)) for old, i in ((True, "_bid"), (False, "_aid")))
    row = F.struct(*columns)
    no_link = F.lit(None).cast("array<string>")
    out = [b.join(b0, "_bid").select(
               F.lit(None).cast("int").alias("pass_no"), no_link.alias("link_columns"),
               F.lit(DELETE).alias("action"), _no_names().alias("changed_columns"),
               row.alias("before"), F.lit(None).cast(b0.select(row).schema[0].dataType)
               .alias("after")),
           a.join(a0, "_aid").select(
               F.lit(None).cast("int").alias("pass_no"), no_link.alias("link_columns"),
               F.lit(INSERT).alias("action"), _no_names().alias("changed_columns"),
               F.lit(None).cast(a0.select(row).schema[0].dataType).alias("before"),
               row.alias("after"))]
    if links:
        names = F.create_map(*[x for no, p in passes.items() for x in (F.lit(no), F.array(*map(F.lit, p)))])
        pairs = reduce(lambda x, y: x.unionByName(y), links).withColumn("link_columns", names[F.col("pass_no")])
        joined = (pairs.join(b0.select("_bid", row.alias("before")), "_bid")
                  .join(a0.select("_aid", row.alias("after")), "_aid"))
        flags = [F.when(~rules.equal(F.col("before")[c], F.col("after")[c], t[c]), F.lit(c))
                 for c in columns]
        changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
        out.append(joined.select("pass_no", "link_columns", F.lit(UPDATE).alias("action"),
                                 changed.alias("changed_columns"), "before", "after")
                   .where(F.size("changed_columns") > 0))
    return reduce(lambda x, y: x.unionByName(y), out)
