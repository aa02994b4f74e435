"""Sensitive-identifier detector for company identifiers (CIKs).

A hit is a maximal run of 1 to 10 digits with a word boundary on each side.
It counts when the column's name names the identifier, or when an identifier
keyword (case ignored) ends 1 to 50 characters before the run ends, within the
same value; line breaks count as characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords of the identifier detector, matched without regard to case.
CIK_KEYWORDS = ["cik", "central index key"]
# Largest distance from the end of a keyword to the end of a digit run.
MAX_KEYWORD_DISTANCE = 50
FINDING_TYPE = "identifier:cik_number"

# Word boundaries follow Unicode letters (flag U), whatever the JVM's default,
# so digits glued to an accented letter stay inside their word.
DIGIT_RUN = r"(?U)\b[0-9]{1,10}\b"
_RUN = r"\b[0-9]{1,10}\b"


def _keyword_alternation() -> str:
    return "|".join(k.replace(" ", r"\ ") for k in CIK_KEYWORDS)


def near_keyword_pattern(max_distance: int = MAX_KEYWORD_DISTANCE) -> str:
    """Digit runs preceded, within ``max_distance`` characters of their end, by a keyword.

    The bounded lookbehind sits after the run, so it measures from the run's
    end back to the keyword's end.
    """
    return rf"(?isuU){_RUN}(?<=(?:{_keyword_alternation()}).{{1,{max_distance}}})"


def column_names_identifier(name: str) -> bool:
    """True when a column's name contains an identifier keyword."""
    lowered = name.lower()
    return any(k in lowered for k in CIK_KEYWORDS)


def hits_in(value: Column, column_name: str, max_distance: int = MAX_KEYWORD_DISTANCE) -> Column:
    """Number of identifier hits in one text value of the named column (0 for NULL)."""
    pattern = DIGIT_RUN if column_names_identifier(column_name) else near_keyword_pattern(max_distance)
    return F.coalesce(F.regexp_count(value, F.lit(pattern)), F.lit(0)).cast("long")


def row_hits(columns: list[str], max_distance: int = MAX_KEYWORD_DISTANCE) -> Column:
    """Total identifier hits over the given text columns of a row."""
    total = F.lit(0).cast("long")
    for name in columns:
        total = total + hits_in(F.col(name), name, max_distance)
    return total
