"""Named jobs: each takes (spark, data_dir) and returns the job's DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet``.  Parameters a user
would pass (search texts, page, run date) have the defaults shown here; the
library functions they call take them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import search
from quire.plans import ingest, models
from quire.session import ensure_utc
from quire.sources.tables import TableSource

# Run time stamp of a build; a parameter so rebuilt output is repeatable.
AS_OF = "2025-07-06 00:00:00"
AS_OF_DATE = "2025-07-06"


def _source(spark: SparkSession, data_dir: str) -> TableSource:
    ensure_utc(spark)
    return TableSource(spark, data_dir)


def warehouse_models(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                     shared_stage: bool = False) -> models.Models:
    """All warehouse models of the landed tables, built lazily, so that a job reads
    only the columns it needs.  With ``shared_stage`` the staged layer is
    checkpointed once, for jobs that read most of it many times."""
    src = _source(spark, data_dir)
    raw = ingest.load_raw_works(src.work_records(), src.citation_links())
    return models.Models(raw, src.entry_types(), as_of, checkpoint_stage=shared_stage)


def _written(df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None,
             rejects: DataFrame | None = None) -> DataFrame:
    """Write a job's result as a table of its layer in a new store; return the stored rows.
    ``rejects`` go into the quarantine table of the layer."""
    from quire.plans.store import Store
    from quire.session import scratch_path
    store = Store(df.sparkSession, scratch_path(df.sparkSession, "warehouse"))
    if rejects is not None:
        store.write_table(rejects, layer, "quarantine")
    return store.write_table(df, layer, table, partition_by=partition_by).select(*df.columns)


# ---- landing -------------------------------------------------------------

def load_raw_works(spark, data_dir):
    """Landed work documents as raw rows: defaults, dates from parts, normalised authors,
    reference DOIs and citing DOIs.  Rejected documents are set aside with a reason."""
    src = _source(spark, data_dir)
    works = src.work_records()
    return _written(ingest.load_raw_works(works, src.citation_links()), "raw", "raw_work", rejects=ingest.quarantine(works))


def quarantine_rejected_works(spark, data_dir):
    """Landed works that cannot become entries, each with its first failing reason."""
    return _written(ingest.quarantine(_source(spark, data_dir).work_records()), "raw", "quarantine")


def preview_works(spark, data_dir):
    """The first five raw rows by id with title, author names, DOI, publisher and date text."""
    src = _source(spark, data_dir)
    return ingest.preview(ingest.load_raw_works(src.work_records(), src.citation_links()), 5)


def extract_search_scoped(spark, data_dir, query="quantum", author="", rows=100):
    """Works a metadata search returns: all query words in the first title or abstract, optional
    author text, top rows by score."""
    return ingest.extract_search_scoped(_source(spark, data_dir).work_records(), query,
                                        rows, author)


def stage_works(spark, data_dir):
    """Raw rows cleaned into staged works (lower-case DOI, type and language; trimmed texts; typed
    date)."""
    stage = warehouse_models(spark, data_dir).stage_with_documents
    stage.createOrReplaceTempView("stage_works")
    return stage


# ---- models ----------------------------------------------------------------

def build_dim_author(spark, data_dir):
    """The author dimension: one keyed row per distinct (name, ORCID, affiliation list)."""
    return _written(warehouse_models(spark, data_dir).dim_author, "intermediate", "author")


def build_dim_organization(spark, data_dir):
    """The organisation dimension: one keyed row per distinct cleaned affiliation name."""
    return _written(warehouse_models(spark, data_dir).dim_organization, "intermediate", "organization")


def build_dim_entry_type(spark, data_dir):
    """The entry-type dimension extended with new staged types, ids continuing from the largest."""
    return _written(warehouse_models(spark, data_dir).dim_entry_type, "intermediate", "entry_type")


def build_fact_entry(spark, data_dir):
    """Entry fact rows with a stable key and a markup-free abstract."""
    return _written(warehouse_models(spark, data_dir).fact_entry_with_documents, "intermediate", "entry")


def build_bridge_entry_author(spark, data_dir):
    """Each entry's authors unnested with position, cleaned name and author key."""
    return _written(warehouse_models(spark, data_dir).bridge_entry_author, "intermediate", "entry_author")


def build_bridge_author_organization(spark, data_dir):
    """Each author's affiliations unnested with position, cleaned name and a stable key."""
    return _written(warehouse_models(spark, data_dir).bridge_author_organization, "intermediate", "author_organization")


def load_target_entry(spark, data_dir):
    """Target entry rows: dated entries with type ids and year partitions.  Entries without a
    usable date are set aside with a reason."""
    m = warehouse_models(spark, data_dir)
    return _written(m.target_entry_with_documents, "target", "entry", partition_by=["pub_year"],
                    rejects=models.target_entry_rejects(m.fact_entry))


def load_target_entry_author(spark, data_dir):
    """Target entry-author rows: one per entry and author with sequence and primary flag."""
    return _written(warehouse_models(spark, data_dir).target_entry_author, "target", "entry_author")


def load_target_author_organization(spark, data_dir):
    """Target author-organisation rows with organisation ids, sequence and primary flag."""
    return _written(warehouse_models(spark, data_dir).target_author_organization, "target", "author_organization")


def entry_details_view(spark, data_dir):
    """The denormalised read view: entry x author x organisation."""
    return warehouse_models(spark, data_dir).entry_details


def citation_edges(spark, data_dir):
    """Distinct citation edges from references and citing DOIs, with their source."""
    return _written(models.citation_edges(warehouse_models(spark, data_dir).target_entry), "target", "citation_edge")


def citations_within_corpus(spark, data_dir):
    """Per work, distinct citing works held in the warehouse next to the reported count."""
    m = warehouse_models(spark, data_dir)
    return models.citations_within_corpus(m.target_entry, models.citation_edges(m.target_entry))


# ---- search ----------------------------------------------------------------

def facet_totals(spark, data_dir):
    """Distinct titles per entry type over the whole read view."""
    return search.facet_totals(entry_details_view(spark, data_dir))


def facet_totals_approx(spark, data_dir):
    """HyperLogLog estimate of distinct titles per entry type."""
    return search.facet_totals_approx(entry_details_view(spark, data_dir))


def faceted_search(spark, data_dir, title="", author="", doi="", types=(), page=0,
                   per_page=10):
    """One page of faceted search: one row per matching title with all its authors."""
    f = search.SearchFilters(title, author, doi, list(types))
    return search.faceted_search(entry_details_view(spark, data_dir), f, page, per_page)


def load_read_view(spark, data_dir, store_root, as_of=AS_OF):
    """Load the landed tables into the warehouse under ``store_root`` and store its read view."""
    from quire.plans.store import Store, StoredModels
    src = _source(spark, data_dir)
    store = Store(spark, store_root, "search")
    store.write_raw(ingest.load_raw_works(src.work_records(), src.citation_links()))
    StoredModels(store, src.entry_types(), as_of)


def search_read_view(spark, store_root, title="", author="", doi="", types=(), page=0, per_page=10):
    """``faceted_search`` on a loaded warehouse; reads its stored read view and nothing else."""
    from quire.plans.store import Store
    details = Store(spark, store_root, "search").read("target", "entry_details")
    return search.faceted_search(details, search.SearchFilters(title, author, doi, list(types)), page, per_page)


def faceted_search_stored(spark, data_dir):
    """Load a new warehouse once, then search its stored read view: first page, no filters."""
    from quire.session import scratch_path
    root = scratch_path(spark, "warehouse")
    load_read_view(spark, data_dir, root)
    return search_read_view(spark, root)


def filtered_facet_counts(spark, data_dir, title="data"):
    """Distinct titles per entry type among rows a search matches (all rows when unfiltered)."""
    return search.filtered_facet_counts(entry_details_view(spark, data_dir),
                                        search.SearchFilters(title=title))


def facet_ratio(spark, data_dir, title="data"):
    """Per entry type the share of titles a search keeps, with the grand total."""
    return search.facet_ratio(entry_details_view(spark, data_dir),
                              search.SearchFilters(title=title))


def known_citation_dois(spark, data_dir, page=0, per_page=10):
    """DOIs of a result page and its cited/citing DOIs that the warehouse holds."""
    details = entry_details_view(spark, data_dir)
    rows = search.faceted_search(details, search.SearchFilters(), page, per_page)
    return search.known_citation_dois(details, rows)


def list_entries(spark, data_dir, q="data", title="", author="", page=0):
    """Listing: one row per (title, author) matching the query, title and author filters; pages of
    ten."""
    return search.list_entries(entry_details_view(spark, data_dir), q=q, title=title,
                               author=author, page=page)


def entries_as_json(spark, data_dir, q="data", page=0):
    """A listing page as JSON records with positions."""
    return search.entries_as_json(entry_details_view(spark, data_dir), q=q, page=page)


def lookup_by_doi(spark, data_dir, doi=None):
    """Every read-view row of one DOI (default: the DOI of the smallest entry id)."""
    m = warehouse_models(spark, data_dir)
    if doi is None:
        first = m.target_entry.orderBy("entry_id").select("doi").limit(1).collect()
        doi = first[0][0] if first else ""
    return search.lookup_by_doi(m.entry_details, doi)


def search_page(spark, data_dir, page=1, per_page=25):
    """A faceted-search page prepared for display with labels, links and paging flags."""
    return search.search_page(entry_details_view(spark, data_dir), search.SearchFilters(),
                              page, per_page)


def recent_entries(spark, data_dir, k=10):
    """The k most recently published entries."""
    return search.recent_entries(warehouse_models(spark, data_dir).target_entry, k)


# ---- checks ----------------------------------------------------------------

def _check(name):
    def run(spark, data_dir, as_of=AS_OF_DATE):
        from quire.operators.checks import warehouse_checks
        return warehouse_checks(warehouse_models(spark, data_dir), as_of)[name]
    run.__name__ = name
    run.__doc__ = f"The {name.replace('_', ' ')} data-quality check over a fresh build."
    return run


check_orcid_format = _check("check_orcid_format")
check_doi_format = _check("check_doi_format")
check_primary_author = _check("check_primary_author")
check_date_range = _check("check_date_range")
check_primary_keys = _check("check_primary_keys")
check_unique_names = _check("check_unique_names")
check_not_null = _check("check_not_null")
check_foreign_keys = _check("check_foreign_keys")
check_partition_range = _check("check_partition_range")


def quality_report(spark, data_dir, as_of=AS_OF_DATE):
    """Every check over a fresh build; violating rows are stored per check."""
    from quire.operators.checks import quality_report as report, warehouse_checks
    from quire.plans.store import Store
    from quire.session import scratch_path
    store = Store(spark, scratch_path(spark, "quality"), "quality")
    m = warehouse_models(spark, data_dir)
    shared = [m.fact_entry, m.target_entry, m.target_entry_author, m.dim_author,
              m.dim_organization, m.target_author_organization]
    for df in shared:
        df.persist()
    try:
        # the report is built from collected counts, so the cache can go after
        out = report(warehouse_checks(m, as_of), store)
        out.collect()
        return out
    finally:
        for df in shared:
            df.unpersist()


# ---- text ------------------------------------------------------------------

def token_index(spark, data_dir):
    """Positional token table over entry titles and abstracts."""
    from quire.operators.text_index import token_index as tokens
    return _written(tokens(warehouse_models(spark, data_dir).target_entry), "target", "entry_token")


def inverted_index(spark, data_dir):
    """Per term and entry, the positions of the term."""
    from quire.operators.text_index import inverted_index as invert
    return _written(invert(token_index(spark, data_dir)), "target", "entry_term")


def term_search(spark, data_dir, query="quantum energy"):
    """Entries whose title or abstract holds every query word."""
    from quire.operators import text_index as T
    entries = warehouse_models(spark, data_dir).target_entry
    return T.term_search(T.token_index(entries), entries, query)


def trigram_table(spark, data_dir):
    """Distinct trigrams of entry titles and author names."""
    from quire.operators import text_index as T
    m = warehouse_models(spark, data_dir)
    return _written(T.trigram_table(T.searchable_texts(m.target_entry, m.dim_author)), "target", "text_trigram")


def substring_search(spark, data_dir, pattern="lun"):
    """Entry titles and author names containing a literal pattern, case ignored."""
    from quire.operators import text_index as T
    m = warehouse_models(spark, data_dir)
    return T.substring_search(T.searchable_texts(m.target_entry, m.dim_author), pattern)


# ---- storage -----------------------------------------------------------------

def entries_by_year_range(spark, data_dir, from_year=1995, to_year=2004):
    """Stores the target entry table by year partition, then reads only the
    partitions overlapping the range."""
    from quire.plans.store import read_year_range
    from quire.session import scratch_path
    path = scratch_path(spark, "entry_by_year")
    warehouse_models(spark, data_dir).target_entry.write.partitionBy("pub_year").parquet(path)
    return read_year_range(path, spark, from_year, to_year)


def upsert_entries_incremental(spark, data_dir):
    """Merges staged works into a stored table batch by batch (newest delivery wins)."""
    from quire.plans import store as S
    from quire.session import scratch_path
    src = _source(spark, data_dir)
    rows = S.upsert_rows(staged_with_batch(src))
    return S.merge_in_batches(spark, scratch_path(spark, "current_works"), rows)


def staged_with_batch(src: TableSource) -> DataFrame:
    """Staged works with batch_id and fetched_at of their delivery."""
    works = src.work_records()
    stage = models.stage_works(ingest.load_raw_works(works, src.citation_links()))
    batch = works.select(F.col("record_id").alias("id"), "batch_id", "fetched_at")
    return stage.join(batch, "id")


def work_history(spark, data_dir):
    """Every state of each work's metadata with the time in which it was current."""
    from quire.operators.history import work_history as history
    return _written(history(staged_with_batch(_source(spark, data_dir))), "target", "work_history")


def refresh_search_indexes(spark, data_dir, path=None):
    """Loads the landing batches one after another into works and text indexes that are
    stored under ``path``; returns how many works have each term, and how often."""
    from quire.plans.search_index import SearchIndex
    from quire.session import scratch_path
    index = SearchIndex(spark, path or scratch_path(spark, "search_index"))
    staged = staged_with_batch(_source(spark, data_dir)).select(
        "id", "batch_id", "fetched_at", "doi", "title", "authors", "abstract")
    landed = scratch_path(spark, "landed_works")  # by batch, so that a load reads its own works only
    staged.hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(landed)
    staged = spark.read.schema(staged.schema).parquet(landed)
    for batch in sorted(r[0] for r in staged.select("batch_id").distinct().collect()):
        index.load(staged.where(F.col("batch_id") == batch))
    return index.term_counts()


def rebuild_models(spark, data_dir, as_of=AS_OF):
    """Stores the raw rows, then rebuilds every model from the stored raw table."""
    from quire.plans.store import Store, StoredModels
    from quire.session import scratch_path
    src = _source(spark, data_dir)
    store = Store(spark, scratch_path(spark, "warehouse"), "rebuild")
    store.write_raw(ingest.load_raw_works(src.work_records(), src.citation_links()),
                    truncate=True)
    built = StoredModels(store, src.entry_types(), as_of)
    order = ["stage_works", "build_dim_author", "build_dim_organization",
             "build_dim_entry_type", "build_fact_entry", "build_bridge_entry_author",
             "build_bridge_author_organization", "load_target_entry",
             "load_target_entry_author", "load_target_author_organization",
             "entry_details_view"]
    return spark.createDataFrame([(n, built.counts[n]) for n in order],
                                 "model string, row_count bigint")


def refresh_warehouse(spark, data_dir, truncate=False, as_of=AS_OF, store_root=None):
    """The whole load from landed tables to checked target tables."""
    from quire.operators.checks import quality_report as report, warehouse_checks
    from quire.plans.store import Store, StoredModels
    from quire.session import scratch_path
    src = _source(spark, data_dir)
    store = Store(spark, store_root or scratch_path(spark, "warehouse"), "refresh")
    works = src.work_records()
    raw = store.write_raw(ingest.load_raw_works(works, src.citation_links()), truncate)
    quarantined = store.write_quarantine(ingest.quarantine(works), truncate)
    built = StoredModels(store, src.entry_types(), as_of)
    checks = report(warehouse_checks(built, str(as_of)[:10]), store)
    rows = [("raw", raw.count()), ("quarantine", quarantined.count())]
    rows += [(k, v) for k, v in built.counts.items()]
    rows += [(r["check_name"], r["violations"]) for r in checks.collect()]
    return spark.createDataFrame(rows, "name string, rows bigint")


# ---- table comparison --------------------------------------------------------

def entry_version(spark, data_dir, version: str) -> DataFrame:
    """Rows of one exported version of the entry table."""
    return _source(spark, data_dir).entry_versions().where(F.col("version") == version)


def _entry_spec(**kw):
    from quire.operators.compare import DiffSpec
    from quire.schemas import ENTRY_COMPARED_COLUMNS
    return DiffSpec(keys=["entry_id"], columns=list(ENTRY_COMPARED_COLUMNS), **kw)


def diff_rows(spark, data_dir, before="base", after="ours"):
    """Keyed row diff of two entry versions."""
    from quire.operators import compare as C
    return C.diff_rows(entry_version(spark, data_dir, before),
                       entry_version(spark, data_dir, after), _entry_spec())


def diff_cells(spark, data_dir, before="base", after="ours"):
    """Changed cells of a keyed diff with before and after text."""
    from quire.operators import compare as C
    return C.diff_cells(entry_version(spark, data_dir, before),
                        entry_version(spark, data_dir, after), _entry_spec())


def diff_summary(spark, data_dir, before="base", after="ours"):
    """Sizes and change counts of a keyed diff."""
    from quire.operators import compare as C
    return C.diff_summary(entry_version(spark, data_dir, before),
                          entry_version(spark, data_dir, after), _entry_spec())


def diff_tolerant(spark, data_dir, ignore=("is_referenced_by_count",), ignore_case=True,
                  ignore_space=True, eps=1e-6):
    """Keyed diff ignoring chosen columns, case, outer white space and small numeric changes."""
    from quire.operators import compare as C
    spec = _entry_spec(ignore=list(ignore),
                       rules=C.CellRules(ignore_case=ignore_case, ignore_space=ignore_space,
                                         eps=eps))
    return C.diff_rows(entry_version(spark, data_dir, "base"),
                       entry_version(spark, data_dir, "ours"), spec)


def diff_selected_actions(spark, data_dir, allowed=("update", "delete")):
    """Keyed diff restricted to the requested kinds of change."""
    from quire.operators import compare as C
    return C.select_actions(diff_rows(spark, data_dir), list(allowed))


def diff_kth_occurrence(spark, data_dir):
    """Keyed diff linking the k-th row of a repeated key on each side."""
    from quire.operators import compare as C
    return C.diff_kth_occurrence(entry_version(spark, data_dir, "base"),
                                 entry_version(spark, data_dir, "ours"), _entry_spec(),
                                 order=["updated_at"])


def key_quality(spark, data_dir):
    """How well entry_id identifies rows on both sides."""
    from quire.operators import compare as C
    return C.key_quality(entry_version(spark, data_dir, "base"),
                         entry_version(spark, data_dir, "ours"), ["entry_id"])


def _profile_columns(df):
    return [c for c in df.columns if c not in ("version", "updated_at")]


def column_cardinality(spark, data_dir):
    """Distinct values per column and side, ranked, top five as key candidates."""
    from quire.operators import compare as C
    b, a = entry_version(spark, data_dir, "base"), entry_version(spark, data_dir, "ours")
    return C.column_cardinality({"before": b, "after": a}, _profile_columns(b))


def column_cardinality_approx(spark, data_dir, rsd=0.01):
    """HyperLogLog estimates of distinct values per column and side."""
    from quire.operators import compare as C
    b, a = entry_version(spark, data_dir, "base"), entry_version(spark, data_dir, "ours")
    return C.column_cardinality({"before": b, "after": a}, _profile_columns(b),
                                approx_rsd=rsd)


def _three(spark, data_dir):
    return [entry_version(spark, data_dir, v) for v in ("base", "ours", "theirs")]


def diff_three_way(spark, data_dir):
    """Per cell of a parent and two descendants: which side changed it, conflicts."""
    from quire.operators import compare as C
    from quire.schemas import ENTRY_COMPARED_COLUMNS
    p, l, r = _three(spark, data_dir)
    return C.diff_three_way(p, l, r, ["entry_id"], list(ENTRY_COMPARED_COLUMNS))


def _merge(spark, data_dir):
    from quire.operators import compare as C
    from quire.schemas import ENTRY_COMPARED_COLUMNS
    p, l, r = _three(spark, data_dir)
    return C.merge_three_way(p, l, r, ["entry_id"], list(ENTRY_COMPARED_COLUMNS))


def merge_three_way(spark, data_dir):
    """Writes the merged table and the conflict list; returns the merged table."""
    from quire.session import scratch_path
    merged, conflicts = _merge(spark, data_dir)
    root = scratch_path(spark, "merge")
    merged.write.parquet(root + "/merged")
    conflicts.write.parquet(root + "/conflicts")
    return spark.read.parquet(root + "/merged")


def merge_conflicts(spark, data_dir):
    """Conflicting cells and left-out keys of the three-way merge."""
    return _merge(spark, data_dir)[1]


def apply_patch(spark, data_dir):
    """Replays the change feed on the base version; rejected changes are written
    next to the result."""
    from quire.operators.patch import apply_patch as patch
    from quire.schemas import ENTRY_COMPARED_COLUMNS
    from quire.session import scratch_path
    src = _source(spark, data_dir)
    base = entry_version(spark, data_dir, "base").drop("version", "updated_at")
    rows, rejects = patch(base, src.entry_changes(), "entry_id", list(ENTRY_COMPARED_COLUMNS))
    rejects.write.parquet(scratch_path(spark, "patch_rejects"))
    return rows


def apply_patch_forced(spark, data_dir):
    """Replays the change feed on the base version whatever its cells hold; rejected changes
    and overwritten values are written next to the result."""
    from quire.operators.patch import overwrite_patch
    from quire.schemas import ENTRY_COMPARED_COLUMNS
    from quire.session import scratch_path
    base = entry_version(spark, data_dir, "base").drop("version", "updated_at")
    rows, rejects, overwrites = overwrite_patch(
        base, _source(spark, data_dir).entry_changes(), "entry_id", list(ENTRY_COMPARED_COLUMNS))
    root = scratch_path(spark, "forced_patch")
    rejects.write.parquet(f"{root}/rejects")
    overwrites.write.parquet(f"{root}/overwrites")
    return rows


def patch_schema(spark, data_dir):
    """Column changes (add, drop, rename, retype, move) applied to the base version."""
    from quire.operators import compare as C
    changes = [("add", "subtitle", "string"), ("drop", "issue"), ("rename", "page", "pages"),
               ("retype", "reference_count", "bigint"), ("move", "doi", 0)]
    return C.patch_schema(entry_version(spark, data_dir, "base"), changes)


def diff_context_rows(spark, data_dir, context=1):
    """Changed keys with one unchanged neighbour on each side and gap markers."""
    from quire.operators import compare as C
    b, a = entry_version(spark, data_dir, "base"), entry_version(spark, data_dir, "ours")
    return C.context_rows(C.diff_rows(b, a, _entry_spec()), b, a, "entry_id", context)


def diff_changed_columns(spark, data_dir):
    """The columns worth showing for a diff: key, changed columns and neighbours."""
    from quire.operators import compare as C
    from quire.schemas import ENTRY_COMPARED_COLUMNS
    cells = diff_cells(spark, data_dir)
    changed = {r[0] for r in cells.select("column_name").distinct().collect()}
    rows = C.changed_columns_view(["entry_id"] + list(ENTRY_COMPARED_COLUMNS), "entry_id",
                                  changed)
    return spark.createDataFrame(rows, "position int, column_name string, reason string")


def tables_equal(spark, data_dir, pairs=(("base", "ours"), ("base", "base"))):
    """Whether two versions have the same columns, column order and rows."""
    from quire.operators import compare as C
    out = []
    for left, right in pairs:
        a = entry_version(spark, data_dir, left).drop("version", "updated_at")
        b = entry_version(spark, data_dir, right).drop("version", "updated_at")
        out.append((left, right, *C.tables_equal(a, b)))
    return spark.createDataFrame(out, "left_version string, right_version string, "
                                      "same_columns boolean, same_order boolean, "
                                      "same_rows boolean")


def diff_many_tables(spark, data_dir):
    """Compares {entry: base, entry_type} with {entry: ours, change_log}."""
    from quire.operators import compare as C
    src = _source(spark, data_dir)
    one = {"entry": entry_version(spark, data_dir, "base"), "entry_type": src.entry_types()}
    two = {"entry": entry_version(spark, data_dir, "ours"), "change_log": src.entry_changes()}
    return C.diff_collections(one, two, _entry_spec())


def diff_nested_authors(spark, data_dir):
    """Position-by-position diff of the first and latest author list of each work."""
    from quire.operators import compare as C
    return C.diff_nested_authors(_source(spark, data_dir).work_records())


# ---- files -------------------------------------------------------------------

def export_table_files(spark, data_dir):
    """Writes entry_versions as CSV, TSV and JSON lines and checks each reads back."""
    from quire.session import scratch_path
    from quire.sources.files import export_table_files as export
    return export(spark, _source(spark, data_dir).entry_versions(),
                  scratch_path(spark, "export"))


def diff_keyless(spark, data_dir):
    """Aligns base and ours without the entry key, on their most distinctive columns."""
    from quire.operators import compare as C
    from quire.schemas import ENTRY_COMPARED_COLUMNS
    return C.diff_keyless(entry_version(spark, data_dir, "base"),
                          entry_version(spark, data_dir, "ours"), list(ENTRY_COMPARED_COLUMNS))


def diff_reordered_rows(spark, data_dir):
    """The fewest entries that moved between the two versions of the ordered list."""
    from quire.operators.moves import moved_rows
    lines = _source(spark, data_dir).table("entry_listing")
    before, after = (lines.where(F.col("version") == v) for v in ("before", "after"))
    return moved_rows(before, after, "entry_id", ["position", "line_id"])


# ---- analytics -----------------------------------------------------------------

def resolve_authors(spark, data_dir):
    """The person behind each author identity, and how many identities the person has."""
    from quire.operators.persons import resolve_authors as resolve
    return _written(resolve(warehouse_models(spark, data_dir).dim_author), "target", "person")


def citation_rank(spark, data_dir):
    """Weight of each loaded work in the citation network."""
    from quire.operators.citations import citation_rank as rank
    entries = warehouse_models(spark, data_dir).target_entry
    return rank(entries, models.citation_edges(entries))


def journal_impact(spark, data_dir):
    """Citations per work of two years in the following year, by journal and year."""
    from quire.operators.citations import journal_impact as impact
    from quire.plans.store import newest_per_key, work_key
    src = _source(spark, data_dir)
    works = staged_with_batch(src).select(
        work_key(F.col("doi"), F.col("id")).alias("_key"), F.col("id").alias("source_id"), "fetched_at", "doi",
        "publication_date", "container_title")
    return impact(newest_per_key(works, ["doi", "publication_date", "container_title"]), src.citation_links())


def author_productivity(spark, data_dir):
    """Per author identity: loaded entries, primary-author entries, first and last year."""
    from quire.operators.analytics import author_productivity as productivity
    m = warehouse_models(spark, data_dir)
    return productivity(m.target_entry, m.target_entry_author, m.dim_author)


def self_citation_share(spark, data_dir):
    """Per cited DOI: distinct citing DOIs and journal or author self-citations."""
    from quire.operators.analytics import self_citation_share as share
    return share(_source(spark, data_dir).citation_links())


def publisher_year_rollup(spark, data_dir):
    """Entries and reported citations per publisher and year, with subtotals."""
    from quire.operators.analytics import publisher_year_rollup as rollup
    return rollup(warehouse_models(spark, data_dir).target_entry)
