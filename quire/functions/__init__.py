"""Column expressions: every function returns a ``Column`` and stays JVM-side."""

from quire.functions.keys import array_part, surrogate_key
from quire.functions.text import (
    clean_org_name, contains_like, full_name, json_list_or_empty, label_or_na, like_fold,
    literal_contains, preview, strip_markup, trim_spaces, words,
)
from quire.functions.dates import (
    issued_text, partition_label, safe_date, year_between,
)
from quire.functions.cells import cell_text, parse_cell

__all__ = [
    "array_part", "surrogate_key", "clean_org_name", "contains_like", "full_name",
    "json_list_or_empty",
    "label_or_na", "like_fold", "literal_contains", "preview", "strip_markup",
    "trim_spaces", "words", "issued_text", "partition_label", "safe_date",
    "year_between", "cell_text", "parse_cell",
]
