"""The history of every work: each state of its metadata with the time in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.joins import in_sequence
from quire.plans.models import UNKNOWN_DOI

TRACKED = ["title", "publisher", "type", "publication_date", "score", "is_referenced_by_count"]


def work_history(deliveries: DataFrame) -> DataFrame:
    """One row for each state of a work, numbered in time order.

    ``deliveries`` are staged works with their ``fetched_at``.  They count in order of
    fetched_at, so late ones take their place; of several at one time the largest id
    counts.  A delivery that changes no tracked column belongs to the state before it,
    and one that is loaded twice changes nothing.  Works without a DOI have no history.
    """
    known = deliveries.where(F.col("doi") != UNKNOWN_DOI).groupBy("doi", "fetched_at").agg(
        F.max_by(F.struct(F.col("id").alias("source_id"), *TRACKED), "id").alias("r"))
    rows = known.select("doi", "fetched_at", "r.*", F.to_date("fetched_at").alias("day"))
    compared = in_sequence(rows, ["doi"], "day", "fetched_at", TRACKED)
    states = compared.where(~F.struct(*TRACKED).eqNullSafe(F.col("_before"))).drop("_no", "_before", "_after")
    return in_sequence(states, ["doi"], "day", "fetched_at", ["fetched_at"]).select(
        "doi", F.col("_no").cast("int").alias("state_no"), "source_id", F.col("fetched_at").alias("valid_from"),
        F.col("_after.fetched_at").alias("valid_to"), *TRACKED)
