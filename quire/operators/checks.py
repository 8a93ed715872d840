"""Data-quality checks.  Each returns the violating rows; empty output passes.

Checks aggregate before they join (child values are counted per value first,
then anti-joined to the parent keys), so a hot foreign key costs one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.dates import PARTITION_FIRST_DAY, PARTITION_LAST_DAY

# An ORCID iD: four groups of four ASCII digits, the last ending in a digit or
# upper-case X; optionally prefixed by the http or https orcid.org URL.
ORCID_PATTERN = r"^(https?://orcid\.org/)?[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{3}[0-9X]\z"
DOI_PREFIX = "10."
UNKNOWN_DOI = "unknown"


def check_orcid_format(authors: DataFrame) -> DataFrame:
    return (authors.where(F.col("orcid").isNotNull() & ~F.col("orcid").rlike(ORCID_PATTERN))
            .select("author_id", "orcid"))


def check_doi_format(entries: DataFrame) -> DataFrame:
    return (entries.where(F.col("doi").isNotNull() & (F.col("doi") != UNKNOWN_DOI)
                          & ~F.col("doi").startswith(DOI_PREFIX))
            .select("entry_id", "doi"))


def check_primary_author(entries: DataFrame, entry_authors: DataFrame) -> DataFrame:
    per_entry = entry_authors.groupBy("entry_id").agg(
        F.max(F.coalesce(F.col("is_primary_author"), F.lit(False))).alias("has_primary"))
    return (per_entry.where(~F.col("has_primary"))
            .join(entries.select("entry_id"), "entry_id", "left_semi")
            .select("entry_id"))


def check_date_range(entries: DataFrame, as_of: str) -> DataFrame:
    latest = F.add_months(F.lit(as_of).cast("date"), 12)
    d = F.col("publication_date")
    return (entries.where((d > latest) | (d < F.lit(PARTITION_FIRST_DAY).cast("date")))
            .select("entry_id", "publication_date"))


def check_partition_range(fact: DataFrame) -> DataFrame:
    d = F.col("publication_date")
    return (fact.where(d.isNull() | (d < F.lit(PARTITION_FIRST_DAY).cast("date"))
                       | (d > F.lit(PARTITION_LAST_DAY).cast("date")))
            .select("entry_id", "source_id", "publication_date"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_text(*cols: str):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def check_primary_keys(tables: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Key values occurring in more than one row, per (table name, frame, key columns)."""
    return _union([
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(name).alias("table_name"), key_text(*keys).alias("key_value"),
                "occurrences")
        for name, df, keys in tables])


def check_unique_names(tables: list[tuple[str, DataFrame, str]]) -> DataFrame:
    return _union([
        df.groupBy(F.col(col).alias("name")).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(name).alias("table_name"), "name", "occurrences")
        for name, df, col in tables])


def check_not_null(tables: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Per declared-not-null column, the number of null rows (one pass per table)."""
    frames = []
    for name, df, cols in tables:
        counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows"))
            for c in cols])).alias("s")).select("s.*")
        frames.append(stacked.where(F.col("null_rows") > 0)
                      .select(F.lit(name).alias("table_name"), "column_name", "null_rows"))
    return _union(frames)


def check_foreign_keys(relations: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Child values without a parent: (relation, child, fk column, parent, pk column)."""
    frames = []
    for rel, child, fk, parent, pk in relations:
        counts = (child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("child_value"))
                  .agg(F.count(F.lit(1)).alias("child_rows")))
        orphans = counts.join(parent.select(F.col(pk).alias("child_value")), "child_value",
                              "left_anti")
        frames.append(orphans.select(F.lit(rel).alias("relation"),
                                     F.col("child_value").cast("bigint").alias("child_value"),
                                     "child_rows"))
    return _union(frames)


def warehouse_checks(m, as_of: str) -> dict[str, DataFrame]:
    """Every check over one warehouse build (a ``Models`` or stored tables with the
    same attribute names), keyed by check name."""
    return {
        "check_orcid_format": check_orcid_format(m.dim_author),
        "check_doi_format": check_doi_format(m.target_entry),
        "check_primary_author": check_primary_author(m.target_entry, m.target_entry_author),
        "check_date_range": check_date_range(m.target_entry, as_of),
        "check_primary_keys": check_primary_keys([
            ("load_target_entry", m.target_entry, ["entry_id", "publication_date"]),
            ("load_target_entry_author", m.target_entry_author, ["entry_id", "author_id"]),
            ("build_dim_author", m.dim_author, ["author_id"]),
            ("build_dim_organization", m.dim_organization, ["id"]),
            ("load_target_author_organization", m.target_author_organization,
             ["author_organization_surrogate_id"]),
            ("build_dim_entry_type", m.dim_entry_type, ["entry_type_id"]),
        ]),
        "check_unique_names": check_unique_names([
            ("build_dim_organization", m.dim_organization, "name"),
            ("build_dim_entry_type", m.dim_entry_type, "entry_type_name"),
        ]),
        "check_not_null": check_not_null([
            ("load_target_entry", m.target_entry, ["entry_id", "publication_date"]),
            ("load_target_entry_author", m.target_entry_author,
             ["entry_author_surrogate_id", "author_id", "entry_id"]),
            ("load_target_author_organization", m.target_author_organization,
             ["author_organization_surrogate_id", "author_id", "organization_id"]),
            ("build_dim_author", m.dim_author, ["author_id"]),
            ("build_dim_organization", m.dim_organization, ["id"]),
            ("build_dim_entry_type", m.dim_entry_type, ["entry_type_id"]),
        ]),
        "check_foreign_keys": check_foreign_keys([
            ("entry_author.entry_id", m.target_entry_author, "entry_id",
             m.target_entry, "entry_id"),
            ("entry_author.author_id", m.target_entry_author, "author_id",
             m.dim_author, "author_id"),
            ("author_organization.author_id", m.target_author_organization, "author_id",
             m.dim_author, "author_id"),
            ("author_organization.organization_id", m.target_author_organization,
             "organization_id", m.dim_organization, "id"),
            ("entry.entry_type_id", m.target_entry, "entry_type_id",
             m.dim_entry_type, "entry_type_id"),
        ]),
        "check_partition_range": check_partition_range(m.fact_entry),
    }


def quality_report(checks: dict[str, DataFrame], store=None) -> DataFrame:
    """Violation count and pass flag per check.  With a store, each check's
    violating rows are written first and counted from the written table."""
    spark = next(iter(checks.values())).sparkSession
    rows = []
    for name, df in checks.items():
        if store is not None:
            df = store.write_table(df, "checks", name)
        rows.append((name, df.count()))
    out = spark.createDataFrame(rows, "check_name string, violations bigint")
    return out.withColumn("passed", F.col("violations") == 0)
