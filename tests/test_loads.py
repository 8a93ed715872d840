"""Loads that stop, repeat or bring news of works that are there already.  All rows are made up for the tests."""

import datetime as dt
import glob
import os
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from quire import schemas
from quire.plans import ingest, store as S
from quire.plans.search_index import SearchIndex
from quire.plans.segments import FANOUT, SegmentedTables, SegmentWriter
from quire.sources import responses
from quire.sources.tables import TableSource
from quire.streaming import loads

STAGED = ("id bigint, doi string, title string, abstract string, fetched_at timestamp, "
          "authors array<struct<name: string>>")


def day(n):
    return dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def test_a_stopped_load_leaves_the_table_as_it_was(spark, scratch):
    tables = SegmentedTables(spark, os.path.join(scratch, "t"))
    stop = RuntimeError("stopped")
    for n in range(3):
        with pytest.raises(RuntimeError), tables.load() as segment:
            segment.write("rows", spark.range(100))
            raise stop
        with tables.load() as segment:
            segment.write("rows", spark.range(n, n + 1))
        assert sorted(r.id for r in tables.read("rows", "id bigint").collect()) == list(range(n + 1))


def test_replaced_rows_survive_merges_of_segments(spark, scratch):
    path = os.path.join(scratch, "t")
    tables = SegmentedTables(spark, path)
    want = {}
    for n in range(2 * FANOUT + 1):
        rows = {n % 3: n, 100 + n: n}
        want |= rows
        S.replace_by_key(spark, path, spark.createDataFrame(list(rows.items()), "k int, v int"), ["k"])
    assert {r.k: r.v for r in S.read_replaced(spark, path, "k int, v int", ["k"]).collect()} == want
    assert [s.level for s in tables.segments()] == [1, 1, 0] and len(tables.replaced()) == 2 * FANOUT


def test_a_work_counts_as_it_landed_last(spark, tiny_dir, scratch):
    src = TableSource(spark, tiny_dir)
    works, links = src.work_records(), src.citation_links()
    store = S.Store(spark, os.path.join(scratch, "wh"), "landings")
    store.write_raw(ingest.load_raw_works(works, links.limit(0)))
    store.write_raw(ingest.load_raw_works(works, links))
    facts = S.StoredModels(store, src.entry_types(), "2025-07-06").fact_entry
    assert facts.count() == facts.select("source_id").distinct().count() == facts.select("entry_id").distinct().count()
    assert facts.where("cited_by is not null").count() > 0


def test_indexes_follow_each_load(spark, scratch):
    loads = [[(1, "10.1/a", "Old words", None, day(1), [("Ann Ray",)]), (2, "unknown", "Lone <i>word</i>", "<p>One</p>two", day(1), [])],
             [(3, "10.1/a", "New words", "", day(3), [("Ann Rye",)]), (4, "unknown", "Lone", None, day(3), None)],
             [(5, "10.1/a", "Late words", "stale", day(2), [("Ann Ruy",)])]]
    index = SearchIndex(spark, os.path.join(scratch, "index"))
    for n in range(FANOUT + 2):  # the third load comes again and again
        index.load(spark.createDataFrame(loads[min(n, 2)], STAGED))
    counts = {r.term: (r.works, r.occurrences) for r in index.term_counts().collect()}
    assert counts == {"new": (1, 1), "words": (1, 1), "lone": (2, 2), "i": (1, 2), "word": (1, 1), "onetwo": (1, 1)}
    find = lambda df: sorted(r.source_id for r in df.collect())
    assert find(index.find_words("WORDS new")) == [3] and find(index.find_words("old")) == find(index.find_words("")) == []
    assert find(index.find_text("ann rye")) == [3] and find(index.find_text("Ray")) == []
    assert find(index.find_text("LONE")) == find(index.find_text("lo")) == [2, 4]
    assert index.read("entry_token").where("term = 'onetwo'").head().position == 5


def test_tables_of_a_load_are_written_at_the_same_time(spark, scratch, monkeypatch):
    tables, both, write = SegmentedTables(spark, os.path.join(scratch, "tables")), Barrier(2, timeout=60), SegmentWriter.write
    monkeypatch.setattr(SegmentWriter, "write", lambda self, *table: (both.wait(), write(self, *table))[1])
    with tables.load() as segment:
        segment.write_together({"a": spark.range(2), "b": spark.range(3)})
    assert [tables.read(name, "id long").count() for name in "ab"] == [2, 3]


def test_unreadable_responses_are_set_aside(spark, scratch):
    whole = ('{"status": "ok", "message": {"items": [{"record_id": 1, "DOI": "10.1/A", "title": [], "score": 0.1, '
             '"author": [{"family": "Ü\\n", "ORCID": "x", "affiliation": [{}]}], "issued": {"date-parts": [[null]]}, '
             '"reference": [{"DOI": "d"}], "other": 3}, {"record_id": 2}]}}')
    lines = [whole, whole[:150], "", '{"message": {"items": []}}', '{"message": {"items": [{"record_id": "x"}]}}', "no", "{}"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(os.path.join(scratch, "in"))
    works = responses.land_responses(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out")).orderBy("record_id").collect()
    assert [w.record_id for w in works] == [1, 2]
    one, two = works
    assert (one.doi, one.title, one.score, one.issued.date_parts, one.publisher) == ("10.1/A", [], 0.1, [[None]], None)
    assert one.authors[0].asDict(True) == {"given": None, "family": "Ü\n", "orcid": "x", "sequence": None, "affiliation": [{"name": None}]}
    assert one.references[0].doi == "d" and two.title is None and two.issued is None and two.authors is None
    aside = spark.read.parquet(os.path.join(scratch, "out", "quarantine"))
    assert sorted(r.response for r in aside.collect()) == sorted([lines[1], lines[4], lines[5]])


def test_history_joins_equal_states_and_places_late_deliveries(spark):
    from quire.operators.history import TRACKED, work_history
    state = lambda title: (title, "p", "t", None, 1.0, 0)
    rows = [(1, "a", day(1), *state("x")), (2, "a", day(1), *state("y")), (3, "a", day(5), *state("y")),
            (4, "a", day(3), *state("x")), (4, "a", day(3), *state("x")), (5, "a", day(9), *state(None)),
            (6, "a", day(9.2), *state(None)), (7, "unknown", day(1), *state("x"))]
    table = spark.createDataFrame(rows, "id bigint, doi string, fetched_at timestamp, title string, publisher string, "
                                        "type string, publication_date date, score double, is_referenced_by_count int")
    found = work_history(table).orderBy("state_no").collect()
    times = [r.valid_from for r in found]
    assert [(r.state_no, r.source_id, r.title) for r in found] == [(1, 2, "y"), (2, 4, "x"), (3, 3, "y"), (4, 5, None)]
    assert [r.valid_to for r in found] == [*times[1:], None] and found[0].asDict().keys() >= set(TRACKED)


def test_first_arrivals_are_found_without_a_call_for_each_key(spark, scratch):
    # made-up deliveries of two landings; the second repeats a work and has a late one
    works = [[(1, "10.1/A ", 1, day(20)), (2, "10.1/a", 1, day(19)), (3, None, 1, day(20)), (4, None, 1, day(20))],
             [(5, " 10.1/A", 2, day(21)), (6, "10.1/b", 2, day(5)), (7, "10.1/c", 2, day(6)), (8, None, 2, day(21))]]
    empty = spark.createDataFrame([], schemas.WORK_RECORD)
    landing, kept, checkpoint = (f"{scratch}/{x}" for x in ("landing", "kept", "checkpoint"))
    for rows in works:  # the second run resumes where the first one stopped
        landed = spark.createDataFrame(rows, "record_id bigint, doi string, batch_id int, fetched_at timestamp")
        empty.unionByName(landed, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(landing)
        got = loads.dedup_works_stream(spark, landing, kept, checkpoint)
    assert sorted(r.record_id for r in got.collect()) == [2, 3, 4, 7, 8]
    assert not glob.glob(f"{checkpoint}/state/*")  # no state that calls Python once a key


def test_a_year_and_bucket_of_entries_is_stored_together(spark, scratch):
    # made-up works of one year
    raw = spark.range(400).select("id", *[
        F.lit(None).cast(schemas.RAW_AUTHORS if c == "authors" else "string").alias(c)
        for c in ingest.RAW_COLUMNS if c not in ("id", "title", "issued")],
        F.lit("A title").alias("title"), F.lit("2001-02-03").alias("issued"))
    store = S.Store(spark, scratch, "together")
    store.write_raw(raw)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        built = S.StoredModels(store, spark.createDataFrame([], schemas.ENTRY_TYPE), "2025-07-06 00:00:00")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert built.counts["load_target_entry"] == 400
    assert len(glob.glob(f"{scratch}/target/entry/pub_year=2001/*.parquet")) <= S.ENTRY_AUTHOR_BUCKETS
