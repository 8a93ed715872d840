"""Declared schemas of the landed data and of the warehouse tables.

Landed data is always read with a declared schema: inference would scan the
data first and could type a column differently from one delivery to the next.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _f(name, dtype, nullable=True):
    return StructField(name, dtype, nullable)


AFFILIATION = StructType([_f("name", StringType())])

DELIVERED_AUTHOR = StructType([
    _f("given", StringType()),
    _f("family", StringType()),
    _f("orcid", StringType()),
    _f("sequence", StringType()),
    _f("affiliation", ArrayType(AFFILIATION)),
])

REFERENCE = StructType([
    _f("key", StringType()),
    _f("doi", StringType()),
    _f("unstructured", StringType()),
])

# One delivered work document, field names snake-cased, as landed.
WORK_RECORD = StructType([
    _f("record_id", LongType(), False),
    _f("batch_id", IntegerType(), False),
    _f("fetched_at", TimestampType(), False),
    _f("doi", StringType()),
    _f("title", ArrayType(StringType())),
    _f("publisher", StringType()),
    _f("work_type", StringType()),
    _f("score", DoubleType()),
    _f("issued", StructType([_f("date_parts", ArrayType(ArrayType(IntegerType())))])),
    _f("container_title", ArrayType(StringType())),
    _f("page", StringType()),
    _f("volume", StringType()),
    _f("issue", StringType()),
    _f("language", StringType()),
    _f("isbn", ArrayType(StringType())),
    _f("reference_count", IntegerType()),
    _f("is_referenced_by_count", IntegerType(), False),
    _f("abstract", StringType()),
    _f("authors", ArrayType(DELIVERED_AUTHOR)),
    _f("references", ArrayType(REFERENCE)),
])

# One citation link returned by the citation index for a cited work.
CITATION_LINK = StructType([
    _f("oci", StringType(), False),
    _f("citing", StringType(), False),
    _f("cited", StringType(), False),
    _f("creation", StringType()),
    _f("timespan", StringType()),
    _f("journal_sc", StringType(), False),
    _f("author_sc", StringType(), False),
    _f("fetched_at", TimestampType(), False),
])

ENTRY_TYPE = StructType([
    _f("entry_type_id", LongType(), False),
    _f("entry_type_name", StringType(), False),
    _f("entry_type_desc", StringType()),
])

# Exported rows of the entry table in several versions.
ENTRY_VERSION = StructType([
    _f("entry_id", LongType()),
    _f("version", StringType()),
    _f("doi", StringType()),
    _f("title", StringType()),
    _f("publisher", StringType()),
    _f("entry_type", StringType()),
    _f("publication_date", DateType()),
    _f("language", StringType()),
    _f("score", DoubleType()),
    _f("reference_count", IntegerType()),
    _f("is_referenced_by_count", IntegerType()),
    _f("volume", StringType()),
    _f("issue", StringType()),
    _f("page", StringType()),
    _f("updated_at", TimestampType()),
])

# Cell-level change feed against an entry table version.
ENTRY_CHANGE = StructType([
    _f("change_id", LongType()),
    _f("entry_id", LongType()),
    _f("action", StringType()),
    _f("column_name", StringType()),
    _f("old_value", StringType()),
    _f("new_value", StringType()),
    _f("changed_at", TimestampType()),
])

# The columns of an entry version that a comparison looks at, in order.
ENTRY_COMPARED_COLUMNS = [
    "doi", "title", "publisher", "entry_type", "publication_date", "language",
    "score", "reference_count", "is_referenced_by_count", "volume", "issue", "page",
]

RAW_AUTHOR = StructType([
    _f("name", StringType()),
    _f("orcid", StringType()),
    _f("affiliations", ArrayType(StringType())),
])
RAW_AUTHORS = ArrayType(RAW_AUTHOR)

__all__ = [n for n in dir() if n.isupper()] + [
    "ArrayType", "BooleanType", "DateType", "DoubleType", "IntegerType",
    "LongType", "StringType", "StructField", "StructType", "TimestampType",
]
