import datetime as dt
import os

from pyspark.sql import functions as F
from quire.operators.compare import same_rows
from quire.plans import ingest, models
from quire.plans import store as S
from quire.sources.tables import TableSource


def staged_rows(spark, folder):
    src = TableSource(spark, folder)
    works = src.work_records()
    stage = models.stage_works(ingest.load_raw_works(works, src.citation_links()))
    batch = works.select(F.col("record_id").alias("id"), "batch_id", "fetched_at")
    return S.upsert_rows(stage.join(batch, "id"))


def test_upsert_replay_and_order_independent(spark, odd_dir, scratch):
    rows = staged_rows(spark, odd_dir).checkpoint()
    one = os.path.join(scratch, "one")
    merged = S.merge_in_batches(spark, one, rows)
    by_batch = spark.createDataFrame(merged.collect(), merged.schema)
    b = rows.agg(F.max("batch_id")).first()[0]
    S.merge_batch(spark, one, rows.where(F.col("batch_id") == b))
    assert same_rows(S.read_upserted(spark, one), by_batch)
    two = os.path.join(scratch, "two")
    S.merge_batch(spark, two, rows)
    assert same_rows(S.read_upserted(spark, two), by_batch)
    assert by_batch.groupBy("doi").count().where(
        "count > 1 and doi != 'unknown'").count() == 0
    newest = rows.groupBy("_key").agg(F.max(F.struct("fetched_at", "source_id")).alias("m"))
    assert by_batch.count() == newest.count()


def test_year_range_reads_only_its_partitions(spark, tiny_dir, scratch):
    src = TableSource(spark, tiny_dir)
    raw = ingest.load_raw_works(src.work_records(), src.citation_links())
    entries = models.Models(raw, src.entry_types(), "2025-07-06").target_entry
    path = os.path.join(scratch, "entry")
    entries.write.partitionBy("pub_year").parquet(path)
    got = S.read_year_range(path, spark, 1995, 2004)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "legacy" in plan
    want = entries.where(F.year("publication_date").between(1995, 2004))
    assert got.count() == want.count()


def test_json_list_or_empty(spark):
    from quire.functions.text import json_list_or_empty
    df = spark.createDataFrame([('["10.1/a", "10.1/b"]',), ("10.1/c",), (None,), ("[bad",)],
                               "s string")
    got = [r.x for r in df.select(json_list_or_empty(F.col("s")).alias("x")).collect()]
    assert got == [["10.1/a", "10.1/b"], ["10.1/c"], [], []]


def test_refresh_then_search_stored_layers(spark, tiny_dir, scratch):
    from quire import jobs
    from quire.operators import checks, search
    out = {r.name: r.rows for r in jobs.refresh_warehouse(
        spark, tiny_dir, truncate=True, store_root=os.path.join(scratch, "wh")).collect()}
    store = S.Store(spark, os.path.join(scratch, "wh"), "refresh")
    loaded = S.LoadedWarehouse(store)
    assert loaded.target_entry.count() == out["load_target_entry"]
    assert "pub_year" in loaded.target_entry.columns
    stored = search.facet_totals(loaded.entry_details).collect()
    lazy = jobs.facet_totals(spark, tiny_dir).collect()
    assert stored == lazy
    report = {r.check_name: r.violations for r in checks.quality_report(
        checks.warehouse_checks(loaded, "2025-07-06")).collect()}
    assert report == {k: v for k, v in out.items() if k.startswith("check_")}
    doi = loaded.target_entry.orderBy("entry_id").select("doi").first()[0]
    lookup = search.lookup_by_doi(loaded.target_entry.select("entry_id", "doi", "title"), doi)
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(doi), EqualTo(doi," in plan
    assert "ReadSchema: struct<entry_id:bigint,doi:string,title:string>" in plan
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        j = loaded.target_entry.join(loaded.target_entry_author, "entry_id")
        j.write.format("noop").mode("overwrite").save()
        assert "Exchange hashpartitioning" not in j._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    again = {r.name: r.rows for r in jobs.refresh_warehouse(
        spark, tiny_dir, store_root=os.path.join(scratch, "wh")).collect()}
    assert again["raw"] == 2 * out["raw"]


def test_a_landing_loaded_twice_changes_no_model(spark, tmp_path):
    from quire import jobs
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    load = lambda **kw: {r.name: r.rows for r in jobs.refresh_warehouse(
        spark, data, store_root=str(tmp_path / "store"), **kw).collect()}
    once, twice = load(), load()
    grown = {k for k in once if twice[k] != once[k]}
    assert grown <= {"raw", "quarantine", "stage_works"} and twice["raw"] == 2 * once["raw"]
    assert load(truncate=True) == once
