"""Date expressions: dates from delivered parts, safe parsing, year partitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The entry table holds one partition per year 2000-2030 and one 'legacy'
# partition for 1900-1999; other dates fit none.
PARTITION_FIRST_DAY = "1900-01-01"
PARTITION_LAST_DAY = "2030-12-31"
LEGACY_LAST_YEAR = 1999


def issued_text(date_parts: Column) -> Column:
    """Text of the first date-parts list: [y] 'y-01-01', [y,m] 'y-mm-01',
    [y,m,d] 'y-mm-dd' (values unchecked); other shapes or a null part give null."""
    first = F.get(date_parts, 0)
    n = F.size(first)
    y, m, d = F.get(first, 0), F.get(first, 1), F.get(first, 2)
    return (F.when((n == 1) & y.isNotNull(), F.format_string("%d-01-01", y))
            .when((n == 2) & y.isNotNull() & m.isNotNull(),
                  F.format_string("%d-%02d-01", y, m))
            .when((n == 3) & y.isNotNull() & m.isNotNull() & d.isNotNull(),
                  F.format_string("%d-%02d-%02d", y, m, d)))


def empty_date_parts(date_parts: Column) -> Column:
    """True when the first date-parts list is present and empty ([[]])."""
    return F.coalesce(F.size(F.get(date_parts, 0)) == 0, F.lit(False))


def safe_date(text: Column) -> Column:
    """Text read as a calendar date; null when it is not a real date.  Years may have
    fewer than four digits."""
    short = text.rlike(r"^\d{1,3}-\d\d-\d\d$")
    return F.when(short, F.lpad(text, 10, "0")).otherwise(text).try_cast("date")


def in_partition_range(d: Column) -> Column:
    return d.between(F.lit(PARTITION_FIRST_DAY).cast("date"),
                     F.lit(PARTITION_LAST_DAY).cast("date"))


def partition_label(d: Column) -> Column:
    """Year partition of a date: 'legacy' for 1900-1999, else the four-digit year."""
    return F.when(F.year(d) <= LEGACY_LAST_YEAR, F.lit("legacy")).otherwise(
        F.year(d).cast("string"))


def partition_labels_for_years(from_year: int, to_year: int) -> list[str]:
    """Partition values that can hold dates of the inclusive year range."""
    labels = []
    if from_year <= LEGACY_LAST_YEAR and to_year >= 1900:
        labels.append("legacy")
    labels += [str(y) for y in range(max(from_year, 2000), min(to_year, 2030) + 1)]
    return labels


def year_between(d: Column, lo: int, hi: int) -> Column:
    """Year of the date strictly between lo and hi, else null."""
    y = F.year(d)
    return F.when((y > lo) & (y < hi), y)
