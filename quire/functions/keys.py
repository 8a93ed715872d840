"""Stable 60-bit surrogate keys.

key(p1..pn): each part as text (integers in decimal, arrays as their elements
joined by U+001E, null as empty text), parts joined by U+001F, then the first
15 hex digits of the MD5 of the UTF-8 bytes read as a BIGINT.  The separator
keeps ('ab', 'c') apart from ('a', 'bc'); nulls are replaced before joining so
that positions never shift.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PART_SEPARATOR = "\u001f"
ARRAY_ELEMENT_SEPARATOR = "\u001e"


def array_part(c: Column) -> Column:
    """An array as one key part: its elements joined by U+001E."""
    return F.array_join(c, ARRAY_ELEMENT_SEPARATOR, "")


def surrogate_key(*parts: Column) -> Column:
    """BIGINT key of the given parts (pass arrays through ``array_part``)."""
    text = F.concat_ws(
        PART_SEPARATOR, *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
