"""Author identities that belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import clean_org_name
from quire.operators.components import connected_components


def orcid_number(orcid: Column) -> Column:
    """The sixteen characters of an ORCID in any of its written forms; null if it is none."""
    number = F.translate(F.substring_index(orcid, "/", -1), "x- ", "X")
    return F.when(number.rlike("^[0-9]{15}[0-9X]$"), number)


def resolve_authors(authors: DataFrame) -> DataFrame:
    """``author_id, person_id, identities`` for every row of the author dimension.

    Identities are one person if they share an ORCID, or their name and an organisation,
    over any number of steps.  The person is named by the smallest author_id.

    Everybody with the same mark (an ORCID, or a name with an organisation) is linked to
    the smallest identity that has it, so a mark shared by many gives one link for each.
    """
    name = F.trim(F.regexp_replace("name", " +", " "))
    organizations = F.filter(F.transform("organizations", clean_org_name), lambda o: ~o.isin("", "null"))
    marks = F.concat(
        F.array(F.struct(orcid_number(F.col("orcid")).alias("a"), F.lit(None).cast("string").alias("b"))),
        F.coalesce(F.transform(organizations, lambda o: F.struct(name.alias("a"), o.alias("b"))),
                   F.array().cast("array<struct<a:string,b:string>>")))
    # an organisation is never empty, so a mark without one is an ORCID
    marked = authors.select("author_id", F.explode(marks).alias("m")).where("m.a is not null").select(
        "author_id", F.col("m.a").alias("mark"), F.coalesce("m.b", F.lit("")).alias("at")).distinct()
    first = marked.groupBy("mark", "at").agg(F.min("author_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = connected_components(marked.join(first, ["mark", "at"]).select(F.col("author_id").alias("a"), "b"))
    persons = authors.select("author_id").join(groups, F.col("author_id") == F.col("node"), "left").select(
        "author_id", F.coalesce("component", "author_id").alias("person_id"))
    size = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("identities"))
    return persons.join(size, "person_id").select("author_id", "person_id", "identities")
