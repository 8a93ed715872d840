"""Text cleaning and matching expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A markup tag: '<', then anything but '>', then '>'.
MARKUP_TAG = r"<[^>]+>"
# A word: a maximal run of Unicode letters or digits.
WORD = r"[\p{L}\p{N}]+"


def strip_markup(c: Column) -> Column:
    """Remove every markup tag, nothing else."""
    return F.regexp_replace(c, MARKUP_TAG, "")


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces (not other white space)."""
    return F.trim(c)


def clean_org_name(c: Column) -> Column:
    """Organisation name: tags removed, every double quote removed, spaces trimmed."""
    return F.trim(F.regexp_replace(strip_markup(c), '"', ""))


def words(c: Column) -> Column:
    """Lower-cased words of a text, in order (array of strings)."""
    return F.regexp_extract_all(F.lower(c), F.lit(WORD), 0)


def full_name(given: Column, family: Column, missing: str = "Unknown") -> Column:
    """given + ' ' + family, each null part replaced by ``missing``."""
    return F.concat(F.coalesce(given, F.lit(missing)), F.lit(" "),
                    F.coalesce(family, F.lit(missing)))


def like_fold(c: Column, pattern: str) -> Column:
    """lower(c) LIKE lower(pattern); only % and _ in the pattern are wildcards."""
    return F.lower(c).like(pattern.lower().replace("\\", "\\\\"))


def contains_like(c: Column, text: str) -> Column:
    """Case-folded '%text%' match where % and _ typed by the user stay wildcards."""
    return like_fold(c, "%" + text + "%")


def literal_contains(c: Column, text: str) -> Column:
    """Case-folded literal substring test (no wildcards)."""
    return F.lower(c).contains(text.lower())


def preview(c: Column, n: int, missing: str = "N/A") -> Column:
    """First n code points plus '...' when longer; ``missing`` for null or empty."""
    return (F.when(c.isNull() | (c == ""), F.lit(missing))
            .when(F.length(c) > n, F.concat(F.substring(c, 1, n), F.lit("...")))
            .otherwise(c))


def label_or_na(c: Column, missing: str = "N/A") -> Column:
    """The value as text; ``missing`` when null, empty or numeric zero."""
    text = c.cast("string")
    return F.when(c.isNull() | (text == "") | (text == "0"), F.lit(missing)).otherwise(text)


def json_list_or_empty(c: Column) -> Column:
    """A JSON list of texts decoded to an array; a plain (non-JSON) text becomes a
    one-element array, and null or undecodable input an empty array."""
    decoded = F.from_json(c, "array<string>")
    looks_json = F.ltrim(c).startswith("[")
    return (F.when(c.isNull(), F.array().cast("array<string>"))
            .when(looks_json, F.coalesce(decoded, F.array().cast("array<string>")))
            .otherwise(F.array(c)))
