"""Company-id and document-link expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address prefix of filing documents in the regulator's archive.
ARCHIVE_PREFIX = "https://www.sec.gov/Archives/edgar/data/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_cik(c: Column | str) -> Column:
    """Company id as text left-padded with zeros to 10 characters; null if longer than 10.

    Accepts numbers (written in decimal) or text.  A plain ``lpad`` would cut a longer id
    down to a wrong one, so longer input gives null instead.
    """
    s = _col(c).cast("string")
    return F.when(F.length(s) <= 10, F.lpad(s, 10, "0"))


def strip_cik_prefix(c: Column | str) -> Column:
    """Remove one leading ``CIK`` from a company id."""
    return F.regexp_replace(_col(c), r"^CIK", "")


def cik10(c: Column | str) -> Column:
    """Company id in any requested form (``CIK0001234567``, padded, bare) -> 10-digit text."""
    return pad_cik(strip_cik_prefix(c))


def cik_prefix(c: Column | str) -> Column:
    """Add the ``CIK`` prefix unless it is already there."""
    c = _col(c)
    return F.when(c.startswith("CIK"), c).otherwise(F.concat(F.lit("CIK"), c))


def filing_url(cik10d: Column | str, accession: Column | str, primary_document: Column | str) -> Column:
    """Archive link of a filing's primary document; ends in ``/`` when the document is ``''``.

    Null when any part is null.
    """
    return F.concat(
        F.lit(ARCHIVE_PREFIX),
        _col(cik10d),
        F.lit("/"),
        F.replace(_col(accession), F.lit("-"), F.lit("")),
        F.lit("/"),
        _col(primary_document),
    )
