"""One key, title or cited DOI holding a third of all rows: results stay exact
and the plans reduce the hot group with map-side combining aggregates instead
of sorting it in one task."""

import datetime as dt

from pyspark.sql import functions as F

from quire.operators import compare as C
from quire.operators import search
from quire.operators.joins import dense_ids
from quire.plans import ingest, models
from quire.plans import store as S
from quire import schemas


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def hot_table(spark, n=3000):
    # made-up rows: every third row carries key 7
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") + 100).alias("entry_id"),
        (F.col("id") % 5).cast("string").alias("v"))


def test_hot_duplicate_key_in_diff(spark):
    before = hot_table(spark)
    after = hot_table(spark).where("entry_id != 101")
    d = C.diff_rows(before, after, C.DiffSpec(keys=["entry_id"], columns=["v"]))
    got = {(r.entry_id, r.action) for r in d.collect()}
    assert got == {(7, "ambiguous"), (101, "---")}
    assert "Window" not in plan_of(d)


def test_hot_key_numbering_is_exact(spark):
    t = hot_table(spark).withColumn("o", F.col("v"))
    numbered = dense_ids(t.repartition(8), ["o"], 0, "k", group_cols=["entry_id"])
    hot = numbered.where("entry_id = 7").select("k").collect()
    assert sorted(r.k for r in hot) == list(range(1, 1001))


def test_hot_title_heads_use_min_by(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("Editorial"))
        .otherwise(F.concat(F.lit("T"), F.col("id").cast("string"))).alias("title"),
        F.col("id").alias("entry_id"), F.lit(True).alias("is_primary_author"),
        F.col("id").cast("string").alias("author_name"),
        F.lit(None).cast("string").alias("organization_name"))
    for c in search.SEARCH_COLUMNS:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    heads = search.search_heads(rows, search.SearchFilters())
    ed = heads.where("title = 'Editorial'").collect()
    assert len(ed) == 1 and ed[0].author_name == "0"
    assert "Window" not in plan_of(heads)


def test_hot_cited_doi_and_newest_delivery(spark):
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    # made-up citation links: every third one cites the same work
    links = spark.createDataFrame(
        [(f"o{i}", f"10.9/C{i % 500}", "10.1/HOT" if i % 3 == 0 else f"10.1/w{i}", None, None,
          "no", "no", t) for i in range(3000)], schemas.CITATION_LINK)
    cited = {r.cited_key: r.cited_by for r in ingest.citing_dois(links).collect()}
    assert len(cited["10.1/hot"]) == len({f"10.9/c{i % 500}" for i in range(0, 3000, 3)})
    rows = spark.range(3000).select(
        F.lit("k:hot").alias("_key"), F.lit("10.1/hot").alias("doi"),
        F.col("id").alias("source_id"), F.lit(1).alias("batch_id"),
        (F.lit(t).cast("timestamp") + F.make_interval(secs=F.col("id") % 7)).alias("fetched_at"),
        *[F.lit(None).cast(ty).alias(c) for c, ty in
          [("title", "string"), ("publisher", "string"), ("type", "string"),
           ("publication_date", "date"), ("score", "double"),
           ("is_referenced_by_count", "int")]],
        F.lit(0).alias("_bucket"))
    newest = S.newest_per_key(rows).collect()
    assert len(newest) == 1 and newest[0].source_id == max(i for i in range(3000) if i % 7 == 6)


def test_documents_are_not_broadcast(spark):
    # made-up works
    raw = spark.range(20).select("id", *[
        F.lit(None).cast(schemas.RAW_AUTHORS if c == "authors" else "string").alias(c)
        for c in ingest.RAW_COLUMNS if c not in ("id", "title", "raw_data")],
        F.lit("A title").alias("title"), F.concat(F.lit("document "), "id").alias("raw_data"))
    m = models.Models(raw, spark.createDataFrame([], schemas.ENTRY_TYPE), "2025-07-06 00:00:00", checkpoint_stage=False)
    facts = m.fact_entry_with_documents
    assert {(r.source_id, r.raw_data) for r in facts.collect()} == {(i, f"document {i}") for i in range(20)}
    assert "Broadcast" not in plan_of(facts)
