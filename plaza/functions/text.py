"""Text comparison the way the operational store compared it: ignoring case and accents.

Comparisons collate inside the expression and return plain strings, so the
stored spelling is always what a report shows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ICU collations: CI = ignore case, AI = ignore accents, RTRIM = ignore trailing spaces.
FOLD = "UNICODE_CI_AI"
FOLD_RTRIM = "UNICODE_CI_AI_RTRIM"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(c: Column | str, rtrim: bool = False) -> Column:
    """The column under the case- and accent-insensitive collation."""
    return F.collate(_col(c), FOLD_RTRIM if rtrim else FOLD)


def contains_text(haystack: Column | str, needle: str) -> Column:
    """True when ``needle`` appears anywhere in the column, ignoring case and accents."""
    return F.contains(folded(haystack), F.lit(needle))
