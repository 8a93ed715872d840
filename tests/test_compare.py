import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quire.operators import compare as C
from quire.operators.patch import apply_patch, overwrite_patch
from quire.schemas import ENTRY_COMPARED_COLUMNS
from quire.sources.tables import TableSource

COLS = list(ENTRY_COMPARED_COLUMNS)
SCHEMA = "entry_id bigint, doi string, title string, score double, d date"


def spec(**kw):
    return C.DiffSpec(keys=["entry_id"], columns=["doi", "title", "score", "d"], **kw)


@pytest.fixture
def small(spark):
    # made-up versions with a changed cell, a repeated key, a null key and blanks
    d = dt.date(2020, 1, 1)
    before = spark.createDataFrame([
        (1, "a", "T", 1.0, d), (2, "b", "T", 2.0, d), (3, "c", None, 3.0, d),
        (4, "dup", "x", 0.0, d), (4, "dup", "y", 0.0, d), (None, "nk", "n", 0.0, d),
        (6, "", "T", None, None)], SCHEMA)
    after = spark.createDataFrame([
        (1, "a", "T", 1.0, d), (2, "B", "T", 2.0000000001, d), (3, "c", "", 3.0, d),
        (4, "dup", "x", 0.0, d), (5, "new", "T", 5.0, d), (6, None, "T", None, None)], SCHEMA)
    return before, after


def as_set(df, *cols):
    return {tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in cols)
            for r in df.collect()}


def test_diff_rows_classes(small):
    before, after = small
    got = as_set(C.diff_rows(before, after, spec()), "entry_id", "action", "changed_columns")
    assert got == {(2, "->", ("doi", "score")), (3, "->", ("title",)), (4, "ambiguous", ()),
                   (None, "null_key", ()), (5, "+++", ()), (6, "->", ("doi",))}


def test_diff_tolerant_and_actions(small):
    before, after = small
    rules = C.CellRules(ignore_case=True, ignore_space=True, eps=1e-6)
    got = as_set(C.diff_rows(before, after, spec(rules=rules)), "entry_id", "action",
                 "changed_columns")
    assert (2, "->", ("doi", "score")) not in got
    assert (3, "->", ("title",)) in got and (6, "->", ("doi",)) in got
    kept = C.select_actions(C.diff_rows(before, after, spec()), ["delete"])
    assert {r.action for r in kept.collect()} == {"ambiguous", "null_key"}


def test_diff_cells_and_summary(small):
    before, after = small
    cells = as_set(C.diff_cells(before, after, spec()), "entry_id", "column_name",
                   "before_value", "after_value")
    assert (2, "score", "2.0", "2.0000000001") in cells and (3, "title", None, "") in cells
    s = C.diff_summary(before, after, spec()).first()
    assert (s.rows_before, s.rows_after, s.inserts, s.deletes, s.updates) == (7, 6, 1, 0, 3)
    assert (s.ambiguous_keys, s.null_key_rows, s.unchanged, s.cells_changed) == (1, 1, 1, 4)
    assert s.different


def test_self_diff_has_only_unlinkable_rows(spark, tiny_dir):
    base = TableSource(spark, tiny_dir).entry_versions().where(F.col("version") == "base")
    d = C.diff_rows(base, base, C.DiffSpec(keys=["entry_id"], columns=COLS))
    assert {r.action for r in d.collect()} <= {"ambiguous", "null_key"}


def test_renamed_key_and_missing_key(small):
    before, after = small
    renamed = after.withColumnRenamed("entry_id", "work_key")
    a = as_set(C.diff_rows(before, renamed, spec(key_map={"entry_id": "work_key"})),
               "entry_id", "action")
    assert a == as_set(C.diff_rows(before, after, spec()), "entry_id", "action")
    with pytest.raises(ValueError):
        C.diff_rows(before, renamed, spec())


def test_added_column(small):
    before, after = small
    after = after.withColumn("subtitle", F.when(F.col("entry_id") == 1, F.lit("s")))
    got = as_set(C.diff_rows(before, after, spec(added_columns=True)), "entry_id", "action",
                 "changed_columns")
    assert (1, "+", ("subtitle",)) in got


def test_merge_laws(spark, tiny_dir):
    v = TableSource(spark, tiny_dir).entry_versions()
    p, a, b = [v.where(F.col("version") == x).drop("version", "updated_at")
               for x in ("base", "ours", "theirs")]

    def merged(x, y, z):
        m, conflicts = C.merge_three_way(x, y, z, ["entry_id"], COLS)
        return m, conflicts

    def unique_rows(df):
        bad = (df.where(F.col("entry_id").isNotNull()).groupBy("entry_id").count()
               .where("count > 1").select("entry_id"))
        return df.where(F.col("entry_id").isNotNull()).join(bad, "entry_id", "left_anti")

    ok_keys = unique_rows(p).join(unique_rows(b), "entry_id", "left_semi")
    m, conflicts = merged(p, p, b)
    expect = unique_rows(b).join(unique_rows(p).select("entry_id"), "entry_id", "left_semi") \
        .unionByName(unique_rows(b).join(p.select("entry_id"), "entry_id", "left_anti"))
    assert C.same_rows(m.select(*expect.columns), expect)
    assert conflicts.where(F.col("column_name").isNotNull()).count() == 0
    m2, c2 = merged(p, a, a)
    assert c2.where(F.col("column_name").isNotNull()).count() == 0
    assert ok_keys.count() > 0


def test_three_way_outcomes(spark):
    s = "entry_id bigint, x string"
    p = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, "a"), (5, "a")], s)
    l = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (4, "c"), (6, "n")], s)
    r = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, "d"), (6, "m"), (5, "a")], s)
    got = as_set(C.diff_three_way(p, l, r, ["entry_id"], ["x"]), "entry_id", "outcome")
    assert got == {(1, "local"), (2, "remote"), (3, "same"), (4, "conflict"),
                   (5, "deleted_local"), (6, "added_both")}
    m, conflicts = C.merge_three_way(p, l, r, ["entry_id"], ["x"])
    assert as_set(m, "entry_id", "x") == {(1, "b"), (2, "b"), (3, "b"), (4, "c"), (6, "n")}
    assert as_set(conflicts, "entry_id", "column_name") == {(4, "x"), (6, "x")}


def test_patch_replays_true_changes(spark):
    """Changes built from a diff (true old values) turn the first version into the second."""
    s = "entry_id bigint, doi string, title string, score double, d date"
    d = dt.date(2020, 1, 1)
    first = spark.createDataFrame([(1, "a", "T", 1.5, d), (2, "b", None, 2.0, d),
                                   (3, "c", "x", None, None), (None, "z", "n", 0.0, d)], s)
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    # a made-up change feed: true changes, a stale old value, a null key, an
    # unknown column and a delete of a missing key
    changes = spark.createDataFrame([
        (1, 1, "update", "title", "T", "U", t0), (2, 2, " Update", "d", "2020-01-01",
                                                  "2021-02-03", t0),
        (3, 3, "DELETE", None, None, None, t0), (4, 4, "insert", "doi", None, "n", t0),
        (5, 4, "insert", "score", None, "4.25", t0 + dt.timedelta(1)),
        (6, 1, "update", "title", "stale", "V", t0 + dt.timedelta(2)),
        (7, None, "update", "title", "x", "y", t0), (8, 2, "update", "subtitle", None, "s", t0),
        (9, 9, "delete", None, None, None, t0)],
        "change_id bigint, entry_id bigint, action string, column_name string, "
        "old_value string, new_value string, changed_at timestamp")
    rows, rejects = apply_patch(first, changes, "entry_id", ["doi", "title", "score", "d"])
    second = spark.createDataFrame([(1, "a", "U", 1.5, d), (2, "b", None, 2.0,
                                                              dt.date(2021, 2, 3)),
                                    (4, "n", None, 4.25, None), (None, "z", "n", 0.0, d)], s)
    assert C.same_rows(rows.select(*second.columns), second)
    assert as_set(rejects, "change_id", "reason") == {
        (6, "old_value_mismatch"), (7, "null_key"), (8, "unknown_column"), (9, "missing_key")}


def test_forced_patch_overwrites_and_lists_what_it_replaced(spark):
    t = [dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 8)]
    base = spark.createDataFrame([(1, "a", 1.5), (1, "b", None), (2, "c", 2.0), (3, "d", 3.0)], "entry_id bigint, title string, score double")
    changes = spark.createDataFrame([  # a made-up feed against an older version
        (1, 1, "update", "title", "a", "x", t[0]), (2, 1, "update", "score", "9.0", "4.0", t[1]), (3, 2, "update", "title", "old", None, t[2]),
        (4, 2, "update", "title", None, "last", t[3]), (5, 4, "update", "title", "a", "b", t[4]), (6, 3, "delete", None, None, None, t[5]),
        (7, 3, "update", "title", "d", "e", t[6])],
        "change_id bigint, entry_id bigint, action string, column_name string, old_value string, new_value string, changed_at timestamp")
    rows, rejects, overwrites = overwrite_patch(base, changes, "entry_id", ["title", "score"])
    assert as_set(rows, "entry_id", "title", "score") == {(1, "x", 4.0), (2, "last", 2.0)} and rows.count() == 3
    assert as_set(rejects, "change_id", "reason") == {(5, "missing_key"), (7, "missing_key")}
    assert as_set(overwrites, "change_id", "replaced") == {(1, "b"), (2, "1.5"), (2, None), (3, "c")}


def test_schema_diff_and_patch_schema(spark, tiny_dir):
    before = TableSource(spark, tiny_dir).entry_versions()
    after = C.patch_schema(before, [("add", "subtitle", "string"), ("drop", "issue"),
                                    ("rename", "page", "pages"),
                                    ("retype", "reference_count", "bigint"), ("move", "doi", 0)])
    assert after.columns[:3] == ["doi", "entry_id", "version"]
    changes = {(c[0], c[1], c[2]) for c in C.schema_diff(before.schema, after.schema,
                                                          {"page": "pages"})}
    assert changes == {("renamed", "page", "pages"), ("removed", "issue", None),
                       ("added", None, "subtitle"), ("retyped", "reference_count",
                                                     "reference_count"),
                       ("moved", "doi", "doi")}
    assert C.schema_diff(before.schema, before.schema) == []


def test_tables_equal_trim_and_context(spark):
    s = "k bigint, v string, blank string"
    a = spark.createDataFrame([(1, "x", None), (1, "x", None), (None, None, None)], s)
    b = spark.createDataFrame([(1, "x", None)], s)
    assert C.tables_equal(a, a) == (True, True, True)
    assert C.tables_equal(a, b) == (True, True, False)
    t = C.trim_blank(a)
    assert t.columns == ["k", "v"] and t.count() == 2
    before = spark.createDataFrame([(k, "a") for k in range(1, 11)], "entry_id bigint, v string")
    after = before.where("entry_id != 5").unionByName(
        spark.createDataFrame([(9, "b")], "entry_id bigint, v string")).where(
        "not (entry_id = 9 and v = 'a')")
    d = C.diff_rows(before, after, C.DiffSpec(keys=["entry_id"], columns=["v"]))
    rows = [(r.seq, r.entry_id, r.action) for r in
            C.context_rows(d, before, after, "entry_id").orderBy("seq").collect()]
    assert rows == [(1, 4, ""), (2, 5, "---"), (3, 6, ""), (4, None, "..."), (5, 8, ""),
                    (6, 9, "->"), (7, 10, "")]


def test_key_quality_and_cardinality(small):
    before, after = small
    q = {r.side: r for r in C.key_quality(before, after, ["entry_id"]).collect()}
    assert q["before"].null_key_rows == 1 and q["before"].top_frequency == 2
    assert q["before"].unique_on_both == 4 and not q["before"].key_ok
    card = {(r.side, r.column_name): r for r in
            C.column_cardinality({"before": before}, ["entry_id", "doi", "title"]).collect()}
    assert card[("before", "doi")].distinct_values == 6
    assert card[("before", "doi")].rank == 1 and card[("before", "title")].rank == 3


def test_keyless_alignment_links_changed_rows(spark):
    # made-up DOIs and titles
    s = "doi string, title string, year int"
    before = spark.createDataFrame([("d1", "A", 2000), ("d2", "B", 2001), ("d3", "C", 2002),
                                    ("d4", "D", 2003), ("same", "E", 1), ("same", "E", 1)], s)
    after = spark.createDataFrame([("d1", "A", 2000), ("d2", "B2", 2001), ("d3x", "C", 2002),
                                   ("d5", "F", 2005), ("same", "E", 1), ("same", "E", 1)], s)
    got = {(r.action, tuple(r.changed_columns),
            r.before.doi if r.before else None, r.after.doi if r.after else None)
           for r in C.diff_keyless(before, after, ["doi", "title", "year"]).collect()}
    assert ("->", ("title",), "d2", "d2") in got
    assert ("->", ("doi",), "d3", "d3x") in got
    assert ("---", (), "d4", None) in got and ("+++", (), None, "d5") in got
    # repeated identical rows cannot be linked one to one
    assert sum(1 for g in got if g[0] in ("---", "+++") and "same" in (g[2], g[3])) == 2


def test_keyless_rows_link_by_any_column(spark):
    columns = list("abcdefg")
    before = spark.createDataFrame([tuple(f"b{c}{i}" for c in columns[:5]) + (f"same{i}", "x") for i in range(4)], columns)
    after = spark.createDataFrame([tuple(f"a{c}{i}" for c in columns[:5]) + (f"same{i}", "x") for i in range(4)], columns)
    rows = C.diff_keyless(before, after, columns).collect()
    assert [(r.action, r.link_columns) for r in rows] == [("->", ["f"])] * 4


def test_nulls_link_no_rows(spark):
    s = "doi string, title string, page string"
    before = spark.createDataFrame([(None, "A", None), ("d2", "B", None)], s)
    after = spark.createDataFrame([(None, "C", None), ("d2", "D", None)], s)
    got = [(r.action, r.link_columns) for r in C.diff_keyless(before, after, ["doi", "title", "page"]).collect()]
    assert sorted(got, key=str) == [("+++", None), ("---", None), ("->", ["doi"])]


def test_keyless_rows_link_without_their_most_distinctive_value(spark):
    # made-up works; title, publisher and page repeat, and only together tell the rows apart
    rows = [(f"d{i}", f"t{i // 4}", f"p{i // 2 % 2}", i % 2) for i in range(8)]
    columns = ["doi", "title", "publisher", "page"]
    edited = [("x5", *r[1:]) if r[0] == "d5" else r for r in rows]
    before = spark.createDataFrame(rows + [("old", "t8", "p1", 8)], columns)
    after = spark.createDataFrame(edited + [("new", "t9", "p1", 9)], columns)
    got = [(r.action, r.changed_columns, r.before and r.before.doi, r.after and r.after.doi)
           for r in C.diff_keyless(before, after, columns).collect()]
    # the rows left over share a common publisher, which does not link them
    assert sorted(got, key=str) == [("+++", [], None, "new"), ("---", [], "old", None), ("->", ["doi"], "d5", "x5")]


def linked_one_pass_after_the_other(before, after, columns):
    """Changed rows that the passes of a keyless diff link, by plain loops; rows are numbered in their first cell."""
    def distinct(c):
        return min(len({r[c] for r in rows if r[c] is not None}) for rows in (before, after))

    order = sorted(range(1, len(columns) + 1), key=lambda c: (-distinct(c), c))
    pools, links = [list(before), list(after)], set()
    for subset in C.keyless_passes(order):
        keys = [Counter(tuple(r[c] for c in subset) for r in rows)
                for rows in (pools if len(subset) > 2 else (before, after))]
        found = [{k: r for r in pool for k in [tuple(r[c] for c in subset)]
                  if n[k] == 1 and sum(v is not None for v in k) >= min(3, len(k))} for pool, n in zip(pools, keys)]
        pairs = [(found[0][k], found[1][k]) for k in found[0].keys() & found[1].keys()]
        links |= {(b[1:], a[1:], tuple(columns[c - 1] for c in subset)) for b, a in pairs if b[1:] != a[1:]}
        pools = [[r for r in pool if r not in gone] for pool, gone in zip(pools, map(set, zip(*pairs) if pairs else ((), ())))]
    return links


def test_keyless_passes_run_together_link_as_one_after_the_other(spark):
    # made-up rows with so few values that many are told apart only once others are linked
    columns, draw = list("abcdef"), random.Random(5)
    before = [(i, *[draw.choice([None, "x", "y", "z", "w"][:3 + c % 3]) for c in range(6)]) for i in range(150)]
    after = [(i, *[v if draw.random() < 0.8 else draw.choice("xyz") for v in r]) for i, *r in before]
    schema = ", ".join(f"{c} string" for c in columns)
    sc = spark.sparkContext
    sc.setJobGroup("keyless", "keyless")
    try:
        rows = C.diff_keyless(*[spark.createDataFrame([r[1:] for r in side], schema) for side in (before, after)], columns).collect()
        jobs = len(sc.statusTracker().getJobIdsForGroup("keyless"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    got = {(tuple(r.before), tuple(r.after), tuple(r.link_columns)) for r in rows if r.action == "->"}
    assert got == linked_one_pass_after_the_other(before, after, columns) and len({g[2] for g in got}) > 5
    assert jobs < 150


def test_only_plain_numbers_compare_within_a_tolerance(spark):
    from pyspark.sql.types import StringType
    rows = spark.createDataFrame([("12d", "12F"), ("12", "12.0"), ("1e1", "10")], "x string, y string")
    same = C.CellRules(eps=0.01).equal(F.col("x"), F.col("y"), StringType())
    assert [r[0] for r in rows.select(same).collect()] == [False, True, True]


def test_kth_occurrence_numbering_matches_window(spark, odd_dir):
    """The distributed per-key numbering equals a plain per-key row_number."""
    from pyspark.sql.window import Window
    from quire.operators.joins import dense_ids
    v = TableSource(spark, odd_dir).entry_versions().where("entry_id is not null")
    order = ["updated_at", "doi", "title"]
    w = Window.partitionBy("entry_id").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    want = v.withColumn("k", F.row_number().over(w).cast("bigint"))
    keyed = v
    for i, c in enumerate(order):
        keyed = keyed.withColumn(f"_o{i}", F.struct(F.col(c).isNotNull().alias("x"),
                                                    F.col(c).alias("v")))
    got = dense_ids(keyed, [f"_o{i}" for i in range(3)], 0, "k", group_cols=["entry_id"]) \
        .drop("_o0", "_o1", "_o2")
    cols = ["entry_id", "version", "updated_at", "doi", "title", "k"]
    assert same_rows_ignoring_ties(got.select(*cols), want.select(*cols))


def same_rows_ignoring_ties(a, b):
    key = ["entry_id", "version", "updated_at", "doi", "title"]
    ga = a.groupBy(*key).agg(F.sort_array(F.collect_list("k")).alias("ks"))
    gb = b.groupBy(*key).agg(F.sort_array(F.collect_list("k")).alias("ks"))
    return C.same_rows(ga, gb)


def test_approximate_counts_within_five_percent(spark, data_root):
    from quire import jobs
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        exact = {(r.side, r.column_name): r.distinct_values
                 for r in jobs.column_cardinality(spark, d).collect()}
        approx = {(r.side, r.column_name): r.distinct_values_estimate
                  for r in jobs.column_cardinality_approx(spark, d).collect()}
        assert set(exact) == set(approx)
        for k, n in exact.items():
            assert abs(approx[k] - n) <= 0.05 * n, (k, n, approx[k])
        facets = {r.entry_type_name: r.title_count for r in jobs.facet_totals(spark, d).collect()}
        est = {r.entry_type_name: r.title_count_estimate
               for r in jobs.facet_totals_approx(spark, d).collect()}
        assert set(facets) == set(est)
        for k, n in facets.items():
            assert abs(est[k] - n) <= 0.05 * n, (k, n, est[k])


def test_patch_law_on_entry_versions(spark, data_root):
    """A change feed that truly describes ours (true old values) turns base into ours."""
    import datetime as dt
    from quire.functions.cells import cell_text
    v = TableSource(spark, f"{data_root}/sf0.01").entry_versions()
    def unique(version):
        df = v.where(F.col("version") == version).drop("version", "updated_at")
        dup = df.groupBy("entry_id").count().where("count > 1").select("entry_id")
        return df.where(F.col("entry_id").isNotNull()).join(dup, "entry_id", "left_anti")
    base, ours = unique("base"), unique("ours")
    spec = C.DiffSpec(keys=["entry_id"], columns=COLS)
    types = {f.name: f.dataType for f in base.schema.fields}
    t0 = F.lit(dt.datetime(2025, 1, 1)).cast("timestamp")
    updates = C.diff_cells(base, ours, spec).select(
        "entry_id", F.lit("update").alias("action"), "column_name",
        F.col("before_value").alias("old_value"), F.col("after_value").alias("new_value"))
    d = C.diff_rows(base, ours, spec)
    inserted = ours.join(d.where("action = '+++'").select("entry_id"), "entry_id")
    inserts = inserted.select("entry_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), cell_text(F.col(c), types[c]).alias("v"))
        for c in COLS])).alias("x")).where("x.v is not null").select(
        "entry_id", F.lit("insert").alias("action"), "x.column_name",
        F.lit(None).cast("string").alias("old_value"), F.col("x.v").alias("new_value"))
    deletes = d.where("action = '---'").select(
        "entry_id", F.lit("delete").alias("action"), F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("old_value"), F.lit(None).cast("string").alias("new_value"))
    feed = updates.unionByName(inserts).unionByName(deletes).withColumn(
        "change_id", F.monotonically_increasing_id()).withColumn("changed_at", t0)
    rows, rejects = apply_patch(base, feed, "entry_id", COLS)
    assert rejects.count() == 0
    assert C.same_rows(rows.select(*ours.columns), ours)
