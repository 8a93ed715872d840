import datetime as dt

from quire import schemas
from quire.plans import ingest, models

T = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)


def work(rid, **kw):
    """A made-up delivered work document for the test."""
    base = dict(record_id=rid, batch_id=1, fetched_at=T, doi=f"10.1/W{rid}", title=["T"],
                publisher="P", work_type="Journal-Article", score=1.0,
                issued={"date_parts": [[2020, 3, 9]]}, container_title=None, page=None,
                volume=None, issue=None, language="EN", isbn=None, reference_count=1,
                is_referenced_by_count=0, abstract=None, authors=None, references=None)
    base.update(kw)
    return base


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.WORK_RECORD)


def test_raw_rows_defaults_and_normalisation(spark):
    rows = [
        work(1, title=None, publisher=None, work_type=None, isbn=None,
             authors=[{"given": None, "family": "Lee", "orcid": "0000-0001-0002-0003",
                       "sequence": "first",
                       "affiliation": [{"name": ""}, {"name": "A"}, {"name": None}]},
                      {"given": "Ann", "family": None, "orcid": None, "sequence": "additional",
                       "affiliation": []}],
             references=[{"key": "r1", "doi": "10.1/X", "unstructured": None},
                         {"key": "r2", "doi": None, "unstructured": "text"},
                         {"key": "r3", "doi": "", "unstructured": None}]),
        work(2, title=[], doi="10.1/empty"),
        work(3, issued={"date_parts": [[]]}),
        work(4, issued={"date_parts": [[2020, 13]]}, doi="10.1/CITED"),
        work(5, issued=None, title=["First", "Second"]),
    ]
    links = spark.createDataFrame(
        [("o1", "10.9/B", "10.1/cited", None, None, "no", "no", T),
         ("o2", "10.9/a", "10.1/Cited", None, None, "no", "no", T),
         ("o3", "10.9/A", "10.1/cited", None, None, "no", "no", T)], schemas.CITATION_LINK)
    raw = {r.id: r for r in ingest.load_raw_works(frame(spark, rows), links).collect()}
    assert set(raw) == {1, 4, 5}
    r1 = raw[1]
    assert (r1.title, r1.publisher, r1.type, r1.isbn) == ("Unknown", "Unknown", "Unknown", [])
    assert r1.authors[0].name == "Unknown Lee" and r1.authors[0].affiliations == ["A"]
    assert r1.authors[1].name == "Ann Unknown" and r1.authors[1].affiliations is None
    assert r1.citations == ["10.1/X"] and r1.cited_by is None
    assert r1.issued == "2020-03-09" and r1.publication_date is None
    assert raw[4].issued == "2020-13-01" and raw[4].cited_by == ["10.9/a", "10.9/b"]
    assert raw[5].title == "First" and raw[5].issued is None
    staged = {r.id: r for r in models.stage_works(ingest.load_raw_works(
        frame(spark, rows), links)).collect()}
    assert staged[4].publication_date is None and staged[4].doi == "10.1/cited"
    assert staged[1].type == "unknown" and staged[1].language == "en"
    assert staged[1].publication_date == dt.date(2020, 3, 9)


def test_quarantine_first_reason(spark):
    rows = [work(1), work(2, title=[], issued={"date_parts": [[]]}),
            work(3, issued={"date_parts": [[]]}), work(4, issued={"date_parts": [[2021, 2, 30]]}),
            work(5, issued={"date_parts": [[None]]}), work(6, issued=None),
            work(7, issued={"date_parts": [[1871]]}), work(8, issued={"date_parts": [[2031, 1]]}),
            work(9, title=None)]
    got = {r.record_id: r.reason for r in ingest.quarantine(frame(spark, rows)).collect()}
    assert got == {2: "empty_title", 3: "empty_date_parts", 4: "invalid_date",
                   5: "missing_date", 6: "missing_date", 7: "date_out_of_range",
                   8: "date_out_of_range"}


def test_extract_search_scoped(spark):
    rows = [work(1, title=["Quantum dots"], score=2.0),
            work(2, title=["Other"], abstract="<p>quantum-leap</p>", score=None),
            work(3, title=["Quantumness"], score=9.0),
            work(4, title=["quantum"], score=2.0,
                 authors=[{"given": "Ada", "family": "Byron", "orcid": None, "sequence": None,
                           "affiliation": None}])]
    got = ingest.extract_search_scoped(frame(spark, rows), "Quantum", 10).collect()
    assert [r.record_id for r in got] == [1, 4, 2]
    got = ingest.extract_search_scoped(frame(spark, rows), "quantum", 10, "a b").collect()
    assert [r.record_id for r in got] == [4]


def test_raw_data_round_trips_the_delivered_row(spark, tiny_dir):
    from pyspark.sql import functions as F
    from quire.operators.compare import same_rows
    from quire.sources.tables import TableSource
    src = TableSource(spark, tiny_dir)
    works = src.work_records()
    raw = ingest.load_raw_works(works, src.citation_links())
    parsed = raw.select(F.from_json("raw_data", schemas.WORK_RECORD,
                                    {"timestampFormat": ingest.RAW_TIMESTAMP_FORMAT}).alias("w")
                        ).select("w.*")
    kept = works.where(ingest.is_loadable(works))
    assert same_rows(parsed, kept)
