"""Company identifier (CIK) handling: normalising and masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_leading_zeros(c) -> Column:
    """Text without leading zeros; a text of zeros only becomes ``"0"``."""
    return F.regexp_replace(_col(c).cast("string"), r"(?s)^0+(?=.)", "")


def mask_digest(c) -> Column:
    """Lowercase hex SHA-256 of the identifier text without leading zeros.

    ``"0000000042"``, ``"42"`` and the integer 42 give the same digest, and
    NULL stays NULL.
    """
    return F.sha2(strip_leading_zeros(c), 256)


def accession_filer(c) -> Column:
    """The submitting filer of an accession number: the text before its first hyphen."""
    return F.substring_index(_col(c), "-", 1)


def reveals_identifier(accession, masked) -> Column:
    """Whether an accession number starts with the identifier that ``masked`` is the digest of."""
    found = _col(accession).contains("-") & (mask_digest(accession_filer(accession)) == _col(masked))
    return F.coalesce(found, F.lit(False))


def pad_cik(c) -> Column:
    """A digits-only identifier left-padded with zeros to ten characters.

    Longer identifiers are kept whole (``lpad`` alone would cut them).
    """
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), F.when(F.length(c) >= 10, c).otherwise(F.lpad(c, 10, "0")))
