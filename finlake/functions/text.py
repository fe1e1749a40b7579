"""Text expressions for column names and HTML table cells."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The HTML entities a constituent-page cell may carry, decoded in this order; '&amp;' is
# last so that an escaped entity such as '&amp;lt;' becomes the text '&lt;', not '<'.
HTML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]


def normalize_column_name(name: str) -> str:
    """Trim a column name and turn each space or hyphen into ``_``."""
    return re.sub(r"[ -]", "_", name.strip())


def normalize_column_expr(c: Column) -> Column:
    """Column version of :func:`normalize_column_name` for header cells held as data."""
    return F.regexp_replace(F.trim(c), r"[ -]", "_")


def html_cell_text(c: Column) -> Column:
    """Inner HTML of a cell -> its text: tags removed, common entities decoded, trimmed.

    An empty result is null.
    """
    t = F.regexp_replace(c, r"<[^>]*>", "")
    for entity, char in HTML_ENTITIES:
        t = F.replace(t, F.lit(entity), F.lit(char))
    t = F.regexp_replace(t, r"^\s+|\s+$", "")
    return F.when(t != "", t)


def normalize_columns(df):
    """Rename every column of ``df`` with :func:`normalize_column_name`."""
    return df.toDF(*[normalize_column_name(c) for c in df.columns])
